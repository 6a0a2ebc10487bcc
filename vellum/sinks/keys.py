"""Key catalogs kept in a folder."""

from __future__ import annotations

import json

from pyarrow import fs

from vellum.sources.files import filesystem_for


def load_keys(folder: str) -> dict[int, str]:
    """The catalog that was saved last, empty if there is none."""
    filesystem, root = filesystem_for(folder)
    saved = [info.path for info in filesystem.get_file_info(fs.FileSelector(root, allow_not_found=True))
             if info.path.endswith(".json")]
    if not saved:
        return {}
    with filesystem.open_input_stream(max(saved)) as stream:
        return {int(version): key for version, key in json.loads(stream.read()).items()}


def save_keys(folder: str, catalog: dict[int, str]) -> None:
    """Save the catalog under its newest version; earlier files stay as they are.

    The file gets its name only once it is complete, so a reader never meets
    half a catalog.
    """
    filesystem, root = filesystem_for(folder)
    filesystem.create_dir(root, recursive=True)
    path = f"{root}/{max(catalog):09d}.json"
    with filesystem.open_output_stream(f"{path}.part") as stream:
        stream.write(json.dumps(catalog).encode())
    filesystem.move(f"{path}.part", path)
