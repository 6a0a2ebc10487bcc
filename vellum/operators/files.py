"""File listings: provider filters, manifest descriptions, ten-file tasks.

A manifest row describes one document file: fileId, fileName, filePath,
fileType, fileSize, fileExtension and fileDownloadLink. Each cloud store
reports paths and types differently; the three ``*_manifest`` functions
turn their listings into the same manifest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.operators.sampling import with_global_position

# File extensions kept from Box and Dropbox listings; matching is case-sensitive.
DOCUMENT_EXTENSIONS = ["doc", "docx", "xls", "xlsx", "ppt", "pptx", "odt", "ods", "odp",
                       "txt", "rtf", "pdf"]

# MIME types kept from Drive listings.
DOCUMENT_MIME_TYPES = [
    "application/msword",
    "application/vnd.openxmlformats-officedocument.wordprocessingml.document",
    "application/vnd.ms-excel",
    "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet",
    "application/vnd.ms-powerpoint",
    "application/vnd.openxmlformats-officedocument.presentationml.presentation",
    "application/vnd.oasis.opendocument.text",
    "application/vnd.oasis.opendocument.spreadsheet",
    "application/vnd.oasis.opendocument.presentation",
    "text/plain",
    "application/pdf",
    "application/rtf",
]

MANIFEST_COLUMNS = ["job_id", "fileId", "fileName", "filePath", "fileType", "fileSize",
                    "fileExtension", "fileDownloadLink"]

TASK_SIZE = 10


def name_extension(name: Column) -> Column:
    """Text after the last dot of a name, or the whole name when it has none."""
    return F.substring_index(name, ".", -1)


def filter_by_extension(files: DataFrame, extension: Column, allowed=DOCUMENT_EXTENSIONS,
                        exclude_name: str | None = None) -> DataFrame:
    kept = files.where(extension.isin(*allowed))
    if exclude_name:
        kept = kept.where(~F.col("file_name").contains(exclude_name))
    return kept


def box_manifest(entries: DataFrame) -> DataFrame:
    """Box files with a supported extension, managed-user exports dropped, Box-style paths."""
    files = entries.where((F.col("provider") == "box") & (F.col("item_type") == "file"))
    ext = F.coalesce(F.col("extension"), name_extension(F.col("file_name")))
    kept = filter_by_extension(files, ext, exclude_name="managed_users")
    path = F.when(F.coalesce(F.size("path_names"), F.lit(0)) > 0,
                  F.concat(F.lit("/"), F.array_join("path_names", "/"))).otherwise(
        F.col("parent_name"))
    return kept.select("job_id", F.col("file_id").alias("fileId"),
                       F.col("file_name").alias("fileName"), path.alias("filePath"),
                       F.col("extension").alias("fileType"),
                       F.col("file_size").cast("long").alias("fileSize"),
                       F.col("extension").alias("fileExtension"),
                       F.lit(None).cast("string").alias("fileDownloadLink"))


def dropbox_manifest(entries: DataFrame) -> DataFrame:
    """Dropbox files with a supported extension; the path includes the file name."""
    files = entries.where((F.col("provider") == "dropbox") & (F.col("item_type") == "file"))
    ext = name_extension(F.col("file_name"))
    kept = filter_by_extension(files, ext)
    return kept.select("job_id", F.col("file_id").alias("fileId"),
                       F.col("file_name").alias("fileName"),
                       F.col("path_display").alias("filePath"),
                       F.upper(ext).alias("fileType"),
                       F.col("file_size").cast("long").alias("fileSize"),
                       ext.alias("fileExtension"),
                       F.lit(None).cast("string").alias("fileDownloadLink"))


def drive_manifest(entries: DataFrame, folder_paths: DataFrame, root_name: str = "My Drive") -> DataFrame:
    """Owned, downloadable Drive documents by MIME type, with first-parent folder paths."""
    files = entries.where((F.col("provider") == "drive") & F.col("owned_by_me")
                          & F.col("download_link").isNotNull()
                          & F.col("mime_type").isin(*DOCUMENT_MIME_TYPES))
    files = files.withColumn("_parent", F.get(F.col("parent_ids"), 0))
    joined = files.join(folder_paths.select(F.col("folder_id").alias("_parent"),
                                            F.col("path").alias("_path")), "_parent", "left")
    return joined.select("job_id", F.col("file_id").alias("fileId"),
                         F.col("file_name").alias("fileName"),
                         F.coalesce(F.col("_path"), F.lit(root_name)).alias("filePath"),
                         F.col("mime_type").alias("fileType"),
                         F.coalesce(F.col("file_size"), F.lit(0)).cast("long").alias("fileSize"),
                         F.col("extension").alias("fileExtension"),
                         F.col("download_link").alias("fileDownloadLink"))


def assign_batches(manifest: DataFrame, size: int = TASK_SIZE) -> DataFrame:
    """Positions within each job in fileId order, and consecutive tasks of ``size`` files.

    Positions come from one distributed range sort over (job_id, fileId),
    so a job holding a large share of files is split over many tasks; the
    per-job offset is a small aggregate joined back.
    """
    numbered = with_global_position(manifest, ["job_id", "fileId"], "_g")
    jobs = numbered.groupBy("job_id").agg(F.min("_g").alias("_first"),
                                          F.count(F.lit(1)).alias("job_files"))
    out = numbered.join(jobs, "job_id")
    position = (F.col("_g") - F.col("_first") + 1).cast("long")
    out = out.withColumn("position", position).withColumn(
        "batch", (F.floor((F.col("position") - 1) / size) + 1).cast("int"))
    last = F.ceil(F.col("job_files") / size).cast("int")
    batch_files = F.when(F.col("batch") < last, F.lit(size)).otherwise(
        F.col("job_files") - (last - 1) * size).cast("int")
    return out.withColumn("batch_files", batch_files).withColumn("job_batches", last).drop(
        "_g", "_first")
