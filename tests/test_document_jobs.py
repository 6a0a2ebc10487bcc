"""Document jobs: messages by attribute list, task times and job states."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from vellum.operators.extract import ExtractionError
from vellum.plans import documents
from vellum.sources.tables import read_table


def test_messages_hold_the_listed_attributes(spark, tiny, tmp_path):
    out = tmp_path / "out"
    rows = documents.document_attribute_extraction(spark, tiny, out_dir=str(out)).collect()
    chunks = {(r.fileId, r.chunkNumber): r for r in spark.read.parquet(str(out / "chunks")).collect()}
    assert len(rows) == len(chunks) > 0
    for row in rows:
        chunk = chunks[row.fileId, row.chunkNumber]
        expected = {"chunkNumber": chunk.chunkNumber, "fileName": chunk.fileName.strip().upper(),
                    "filePath": chunk.filePath, "fileSize": chunk.fileSize}
        assert list(json.loads(row.message).items()) == [(k, v) for k, v in expected.items() if v is not None]

    jobs = read_table(spark, tiny, "extraction_jobs").where(F.col("source_type").isin(*documents.PROVIDERS))
    states = {r.job_id: r.state for r in spark.read.parquet(str(out / "jobs")).collect()}
    assert states == {r.job_id: "succeeded" for r in jobs.collect()}
    assert all((out / f"messages/job_id={job}").is_dir() for job in states)
    tasks = spark.read.parquet(str(out / "tasks")).collect()
    assert all(t.time_started <= t.time_completed for t in tasks)
    assert len({t.time_completed for t in tasks}) > 1


@pytest.mark.parametrize("attribute, code", [
    ({"name": "filename"}, "unknownColumn"),
    ({"name": "fileName", "children": [{"name": "x"}]}, "invalidDataExtractionSpec"),
    ({"name": "fileName", "transformations": [{"function": "Shout"}]}, "unknownTransformation"),
    ({"name": "fileSize", "transformations": [{"function": "Trim"}]}, "transformationFailed"),
])
def test_invalid_lists_publish_nothing(spark, tiny, tmp_path, attribute, code):
    with pytest.raises(ExtractionError) as failure:
        documents.document_attribute_extraction(spark, tiny, [attribute], str(tmp_path / "out"))
    assert failure.value.code == code and not (tmp_path / "out").exists()


def test_the_messages_of_a_job_are_written_together(spark, small, tmp_path):
    documents.document_extraction(spark, small, list(documents.PROVIDERS), str(tmp_path / "out"))
    files = [len(list(job.glob("part-*"))) for job in (tmp_path / "out/messages").glob("job_id=*")]
    assert max(files) == 1


def test_an_attribute_is_resolved_once_for_all_requests(spark, monkeypatch):
    resolved, resolve = [], documents.transformed_columns
    monkeypatch.setattr(documents, "transformed_columns", lambda *a: resolved.append(a) or resolve(*a))
    chunk, values = spark.createDataFrame([], documents.CHUNK_MESSAGE_SCHEMA), {}
    for _ in range(3):
        documents._chunk_attributes(chunk, [{"name": "fileSize"}], documents.TransformationRegistry({}), values)
    assert len(resolved) == len(values) == 1
