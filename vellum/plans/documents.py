"""Document jobs: listings to manifests, bytes to text, text to numbered chunks.

A document job lists and filters its store's files, splits them into tasks
of ten, fetches each file's bytes, extracts its text, drops blank texts,
packs lines into chunks and publishes one chunk record per chunk. Files that
are missing, empty or unparsable become failure records instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vellum.functions.countries import country_aliases
from vellum.operators import documents as docs
from vellum.operators.extract import (Attribute, ExtractionError, TransformationRegistry, non_string_inputs,
                                      parse_attributes, to_messages, transformed_columns, validate_flat)
from vellum.operators.files import (DOCUMENT_MIME_TYPES, assign_batches, box_manifest,
                                    drive_manifest, dropbox_manifest)
from vellum.operators.folders import files_below, resolve_paths
from vellum.operators.requests import Request, own_messages
from vellum.session import run_dir
from vellum.sinks.messages import publish_messages, read_messages
from vellum.sources.tables import read_table

PROVIDERS = {"box": "box", "dropbox": "dropbox", "googledrive": "drive"}

CHUNK_COLUMNS = ["job_id", "fileId", "fileName", "filePath", "fileType", "fileSize",
                 "fileContent", "chunkNumber"]

# Keys of a published chunk record, in order.
CHUNK_MESSAGE_KEYS = ["fileName", "filePath", "fileType", "fileSize", "fileContent",
                      "chunkNumber"]

CHUNK_MESSAGE_SCHEMA = ("fileName string, filePath string, fileType string, fileSize long, "
                        "fileContent string, chunkNumber int")

# Ten-file tasks of one job whose messages are written together.
TASKS_TOGETHER = 100

DOCUMENT_OUTCOME_SCHEMA = ("job_id string, state string, error string, files long, tasks int, "
                           "files_missing long, messages long")

# The attributes of a chunk message when a job asks for names and sizes only.
FILE_ATTRIBUTES = [
    {"name": "chunkNumber"},
    {"name": "fileName", "transformations": [{"function": "Trim"}, {"function": "UpperCase"}]},
    {"name": "filePath"},
    {"name": "fileSize"},
]

_DOCUMENT_EXTENSIONS_SQL = ("('doc', 'docx', 'xls', 'xlsx', 'ppt', 'pptx', 'odt', 'ods', 'odp', "
                            "'txt', 'rtf', 'pdf')")

# Folder paths: walk first parents upward, stopping before a folder already walked.
_FOLDER_WALK_SQL = """
WITH RECURSIVE links AS (SELECT id, name, parents[1] AS parent FROM folders),
walk(folder_id, cur, chain, names) AS (
  SELECT id, parent, [id], [name] FROM links
  UNION ALL
  SELECT w.folder_id, l.parent, list_append(w.chain, l.id), list_append(w.names, l.name)
  FROM walk w JOIN links l ON l.id = w.cur
  WHERE NOT list_contains(w.chain, l.id)),
paths AS (
  SELECT folder_id, 'My Drive/' || array_to_string(list_reverse(names), '/') AS path,
         CAST(len(chain) AS INTEGER) AS depth
  FROM (SELECT *, row_number() OVER (PARTITION BY folder_id ORDER BY len(chain) DESC) AS rn
        FROM walk) t
  WHERE rn = 1)
"""

FOLDER_PATHS_SQL = _FOLDER_WALK_SQL + "SELECT folder_id, path, depth FROM paths"

# Owned, downloadable Drive documents by MIME type, with their folder path.
_DRIVE_SELECT = """
SELECT f.job_id, f.file_id AS fileId, f.file_name AS fileName,
       coalesce(p.path, 'My Drive') AS filePath, f.mime_type AS fileType,
       coalesce(CAST(f.file_size AS BIGINT), 0) AS fileSize, f.extension AS fileExtension,
       f.download_link AS fileDownloadLink
FROM file_entries f LEFT JOIN paths p ON p.folder_id = f.parent_ids[1]
WHERE f.provider = 'drive' AND f.owned_by_me AND f.download_link IS NOT NULL
  AND f.mime_type IN (""" + ", ".join(f"'{m}'" for m in DOCUMENT_MIME_TYPES) + ")\n"
DRIVE_MANIFEST_SQL = _FOLDER_WALK_SQL + _DRIVE_SELECT

# Drive files below the first top-level folder (in id order), with their distance.
FOLDER_CRAWL_SQL = _FOLDER_WALK_SQL.rstrip() + """,
root AS (SELECT min(folder_id) AS r FROM paths WHERE depth = 1),
chains AS (
  SELECT folder_id, chain FROM (
    SELECT *, row_number() OVER (PARTITION BY folder_id ORDER BY len(chain) DESC) AS rn
    FROM walk) t
  WHERE rn = 1)
SELECT f.file_id, CAST(list_position(c.chain, root.r) AS INTEGER) AS depth
FROM file_entries f JOIN chains c ON c.folder_id = f.parent_ids[1] CROSS JOIN root
WHERE f.provider = 'drive' AND list_contains(c.chain, root.r)
"""

# Box document files with their extension, Box-style path and size.
_BOX_SELECT = f"""
SELECT job_id, file_id AS fileId, file_name AS fileName,
       CASE WHEN path_names IS NULL OR len(path_names) = 0 THEN parent_name
            ELSE '/' || list_aggr(path_names, 'string_agg', '/') END AS filePath,
       extension AS fileType, CAST(file_size AS BIGINT) AS fileSize, extension AS fileExtension,
       CAST(NULL AS VARCHAR) AS fileDownloadLink
FROM (SELECT *, coalesce(extension, regexp_extract(file_name, '[^.]*$')) AS ext
      FROM file_entries WHERE provider = 'box' AND item_type = 'file') t
WHERE ext IN {_DOCUMENT_EXTENSIONS_SQL} AND NOT contains(file_name, 'managed_users')
"""
BOX_MANIFEST_SQL = _BOX_SELECT

# Dropbox document files with their extension, display path and size.
_DROPBOX_SELECT = f"""
SELECT job_id, file_id AS fileId, file_name AS fileName, path_display AS filePath,
       upper(ext) AS fileType, CAST(file_size AS BIGINT) AS fileSize, ext AS fileExtension,
       CAST(NULL AS VARCHAR) AS fileDownloadLink
FROM (SELECT *, regexp_extract(file_name, '[^.]*$') AS ext
      FROM file_entries WHERE provider = 'dropbox' AND item_type = 'file') t
WHERE ext IN {_DOCUMENT_EXTENSIONS_SQL}
"""
DROPBOX_MANIFEST_SQL = _DROPBOX_SELECT

# All three manifests numbered per job in fileId order and cut into tasks of ten.
FILE_BATCHES_SQL = _FOLDER_WALK_SQL.rstrip() + f""",
manifest AS ({_BOX_SELECT} UNION ALL {_DROPBOX_SELECT} UNION ALL {_DRIVE_SELECT}),
numbered AS (
  SELECT job_id, fileId, row_number() OVER (PARTITION BY job_id ORDER BY fileId) AS position,
         count(*) OVER (PARTITION BY job_id) AS job_files
  FROM manifest),
cut AS (
  SELECT *, CAST((position - 1) // 10 + 1 AS INTEGER) AS batch,
         CAST(ceil(job_files / 10.0) AS INTEGER) AS job_batches
  FROM numbered)
SELECT job_id, fileId, position, batch,
       CAST(CASE WHEN batch < job_batches THEN 10 ELSE job_files - 10 * (job_batches - 1) END
            AS INTEGER) AS batch_files,
       job_files, job_batches
FROM cut
"""

# Per document job: manifest files, ten-file tasks, planned tasks and initial state.
JOB_PLAN_SQL = _FOLDER_WALK_SQL.rstrip() + f""",
manifest AS ({_BOX_SELECT} UNION ALL {_DROPBOX_SELECT} UNION ALL {_DRIVE_SELECT}),
counts AS (SELECT job_id, count(*) AS files FROM manifest GROUP BY job_id)
SELECT j.job_id, j.source_type, coalesce(c.files, 0) AS files,
       CAST(ceil(coalesce(c.files, 0) / 10.0) AS INTEGER) AS tasks, j.tasks_count AS planned,
       CASE WHEN coalesce(c.files, 0) = 0 THEN 'succeeded' ELSE 'waiting' END AS state
FROM extraction_jobs j LEFT JOIN counts c ON c.job_id = j.job_id
WHERE j.source_type IN ('box', 'dropbox', 'googledrive')
"""


def folder_paths(spark: SparkSession, base: str) -> DataFrame:
    return resolve_paths(read_table(spark, base, "folders"))


def resolve_folder_paths(spark: SparkSession, base: str) -> DataFrame:
    """Every Drive folder's path from My Drive down, with its depth."""
    return folder_paths(spark, base).select("folder_id", "path", "depth")


def drive_folder_crawl(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Drive files anywhere below a folder, with their distance from it.

    Without a ``root``, the first top-level folder (in id order) is crawled.
    """
    folders = read_table(spark, base, "folders")
    paths = resolve_paths(folders)
    if root is None:
        top = paths.where(F.col("depth") == 1).agg(F.min("folder_id").alias("r")).first()
        root = top["r"] if top else ""
    is_folder = not folders.where(F.col("id") == root).isEmpty()
    files = read_table(spark, base, "file_entries").where(F.col("provider") == "drive")
    return files_below(files, paths, root, is_folder)


def box_file_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Box document files per job, described in Box style."""
    return box_manifest(read_table(spark, base, "file_entries"))


def dropbox_file_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Dropbox document files per job, described in Dropbox style."""
    return dropbox_manifest(read_table(spark, base, "file_entries"))


def drive_file_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Owned, downloadable Drive documents per job, with resolved folder paths."""
    return drive_manifest(read_table(spark, base, "file_entries"), folder_paths(spark, base))


def all_manifests(spark: SparkSession, base: str, source_types: Iterable[str] = PROVIDERS) -> DataFrame:
    """The manifests of several stores as one, by default of all."""
    by_store = {"box": box_file_manifest, "dropbox": dropbox_file_manifest, "googledrive": drive_file_manifest}
    return reduce(DataFrame.unionByName, [by_store[store](spark, base) for store in source_types])


def assign_file_batches(spark: SparkSession, base: str) -> DataFrame:
    """Every manifest file with its position, ten-file task and job totals."""
    return assign_batches(all_manifests(spark, base)).select(
        "job_id", "fileId", "position", "batch", "batch_files", "job_files", "job_batches")


def document_job_plan(spark: SparkSession, base: str) -> DataFrame:
    """Per document job: files kept by the provider filter and ten-file tasks planned."""
    jobs = read_table(spark, base, "extraction_jobs").where(
        F.col("source_type").isin(*PROVIDERS))
    files = all_manifests(spark, base).groupBy("job_id").agg(F.count(F.lit(1)).alias("_files"))
    out = jobs.join(files, "job_id", "left")
    n = F.coalesce("_files", F.lit(0)).cast("long")
    return out.select("job_id", "source_type", n.alias("files"),
                      F.ceil(n / 10).cast("int").alias("tasks"),
                      F.col("tasks_count").alias("planned"),
                      F.when(n == 0, "succeeded").otherwise("waiting").alias("state"))


def chunk_documents(spark: SparkSession, base: str, limit: int = docs.DEFAULT_CHUNK_BYTES) -> DataFrame:
    """Every non-blank document split into numbered chunks of whole lines."""
    documents = read_table(spark, base, "documents").select("doc_id", "text")
    return docs.chunk_text(documents, "text", limit, keep=["doc_id"]).select(
        F.col("doc_id").cast("long").alias("doc_id"), "chunk_number", "chunk", "chunk_bytes")


def _hint(manifest: DataFrame) -> DataFrame:
    ext = F.lower(F.coalesce(F.col("fileExtension"), F.substring_index("fileName", ".", -1)))
    txt = (F.col("fileType") == "text/plain") | (F.col("fileType") == "TXT") | \
          ((ext == "txt") & ~F.col("fileType").contains("/"))
    return manifest.withColumn("hint", F.when(txt, "txt"))


def fetched_text(spark: SparkSession, base: str, manifest: DataFrame) -> DataFrame:
    """Manifest rows with their extracted text or an error code.

    Repeated identical blob rows count once; a file with no blob is
    ``missing`` and one with no bytes ``empty``.
    """
    blobs = read_table(spark, base, "file_blobs").withColumnRenamed("file_id", "fileId")
    wanted = blobs.join(manifest.select("fileId"), "fileId", "left_semi").dropDuplicates(["fileId"])
    files = _hint(manifest).join(wanted, "fileId", "left")
    extracted = docs.extract_text(files.select(F.col("fileId").alias("file_id"), "hint",
                                               "content").dropDuplicates(["file_id"]))
    return files.drop("content").join(
        extracted.withColumnRenamed("file_id", "fileId"), "fileId", "left")


def extract_chunks(spark: SparkSession, base: str, jobs: DataFrame, out_dir: str,
                   source_types: Iterable[str] = PROVIDERS,
                   mode: str = "errorifexists") -> tuple[DataFrame, DataFrame]:
    """(chunk records, files with their text or error) of document ``jobs``, written below ``out_dir``.

    Files that could not be fetched or parsed go to ``failures``, one row each.
    The jobs of all stores run as one pass. Only jobs that ask for a sample
    have their chunks ranked.
    """
    manifest = all_manifests(spark, base, source_types).join(jobs.select("job_id", "scope", "sample_size"), "job_id")
    texts = fetched_text(spark, base, assign_batches(manifest))
    texts.write.mode(mode).parquet(f"{out_dir}/_texts")
    texts = spark.read.schema(texts.schema).parquet(f"{out_dir}/_texts")

    failures = texts.where(F.col("error").isNotNull()).select(
        "job_id", "batch", "fileId", "fileName", F.col("error").alias("reason"))
    failures.write.mode(mode).parquet(f"{out_dir}/failures")

    def chunked(wanted: Column) -> DataFrame:
        return docs.chunk_text(texts.where(F.col("error").isNull() & wanted), "text", docs.DEFAULT_CHUNK_BYTES,
                               keep=["job_id", "batch", "position", "sample_size", "fileId", "fileName",
                                     "filePath", "fileType", "fileSize"])

    sampled = F.coalesce((F.col("scope") == "sample") & (F.col("sample_size") > 0), F.lit(False))
    rank = F.row_number().over(Window.partitionBy("job_id", "batch").orderBy("position", "chunk_number"))
    first = chunked(sampled).withColumn("_rank", rank).where(F.col("_rank") <= F.col("sample_size")).drop("_rank")
    records = chunked(~sampled).unionByName(first).select(
        "job_id", "batch", "fileId", "fileName", "filePath", "fileType", "fileSize",
        F.col("chunk").alias("fileContent"), F.col("chunk_number").alias("chunkNumber"))
    records.write.mode(mode).parquet(f"{out_dir}/chunks")
    return spark.read.schema(records.schema).parquet(f"{out_dir}/chunks"), texts


def document_extraction(spark: SparkSession, base: str, source_type: str | list[str],
                        out_dir: str | None = None, message: Column | None = None) -> DataFrame:
    """Run every document job of one or more stores; returns the published chunk records.

    ``message`` is what to publish for a chunk, by default all of its fields.

    Writes chunk records and messages per job (``<out_dir>/messages``), one
    failure row per file that could not be fetched or parsed, and per-task
    and per-job status rows.
    """
    types = [source_type] if isinstance(source_type, str) else list(source_type)
    out_dir = out_dir or run_dir(spark, f"{'_'.join(types)}_documents")
    jobs = read_table(spark, base, "extraction_jobs").where(F.col("source_type").isin(*types))
    written, texts = extract_chunks(spark, base, jobs, out_dir, types)
    job_ids = [r["job_id"] for r in jobs.select("job_id").collect()]
    publish_messages(spark, chunk_messages(_by_job(written), message), f"{out_dir}/messages", job_ids)
    _write_task_status(written, spark.read.parquet(f"{out_dir}/failures"), texts,
                       f"{out_dir}/tasks", f"{out_dir}/jobs", jobs)
    return written.select(*CHUNK_COLUMNS)


def _by_job(chunks: DataFrame) -> DataFrame:
    """``chunks`` with those of a job in one task, or one for each ``TASKS_TOGETHER`` of its tasks.

    Otherwise each Spark task would write a message file for nearly every job.
    """
    partitions = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return chunks.repartition(partitions, "job_id", F.floor(F.col("batch") / TASKS_TOGETHER))


def chunk_messages(chunks: DataFrame, message: Column | None = None) -> DataFrame:
    """One JSON chunk record per chunk, keys in the service's order unless ``message`` is given."""
    if message is None:
        message = to_messages([F.col(k) for k in CHUNK_MESSAGE_KEYS])
    return chunks.select("job_id", message.alias("message"))


def _chunk_attributes(chunk: DataFrame, attributes: Sequence[dict] | str, registry: TransformationRegistry,
                      known: dict[Attribute, Column | None]) -> tuple[Attribute, ...]:
    """The listed attributes of a ``chunk``, in order; adds the values of new ones to ``known``.

    A string function on a number has no value. An invalid list raises
    ``ExtractionError``, before any file is read.
    """
    wanted = tuple(parse_attributes(attributes))
    validate_flat(chunk.schema, wanted, registry)
    for attribute in wanted:
        if attribute not in known:
            wrong = non_string_inputs(chunk, [attribute], registry)
            known[attribute] = None if wrong else transformed_columns(chunk, [attribute], registry)[0]
        if known[attribute] is None:
            raise ExtractionError("transformationFailed", "a string function on a number")
    return wanted


def attribute_message(spark: SparkSession, attributes: Sequence[dict] | str,
                      registry: TransformationRegistry | None = None) -> Column:
    """The message of a chunk with the listed attributes, in order and transformed.

    An invalid list raises ``ExtractionError``, before any file is read.
    """
    registry, values = registry or TransformationRegistry(country_aliases(spark)), {}
    _chunk_attributes(spark.createDataFrame([], CHUNK_MESSAGE_SCHEMA), attributes, registry, values)
    return to_messages(values.values())


def run_document_requests(spark: SparkSession, base: str, requests: DataFrame, out_dir: str,
                          registry: TransformationRegistry | None = None,
                          mode: str = "errorifexists") -> DataFrame:
    """Run document ``requests``, each with its own attribute list; returns one outcome per request.

    All valid requests run as one pass over their files. An invalid one gets
    its error and an empty output, and never stops the others; files without
    text are recorded below ``<out_dir>/failures`` and fail no request. Each
    job's messages go to its own folder below ``<out_dir>/messages``, the
    outcomes to ``<out_dir>/outcomes``; ``mode`` says what to do if these exist.
    """
    registry = registry or TransformationRegistry(country_aliases(spark))
    chunk, values, runnable, errors, stores = spark.createDataFrame([], CHUNK_MESSAGE_SCHEMA), {}, [], [], set()
    for r in requests.select("job_id", "source_type", "attributes").collect():
        try:
            if r["attributes"] is None:
                raise ExtractionError("invalidDataExtractionSpec", "no attribute list")
            runnable.append(Request(r["job_id"], _chunk_attributes(chunk, r["attributes"], registry, values)))
            errors.append((r["job_id"], None))
            stores.add(r["source_type"])
        except ExtractionError as err:
            errors.append((r["job_id"], err.code))
    errors = spark.createDataFrame(errors, "job_id string, error string")
    valid = requests.join(errors.where("error is null").select("job_id"), "job_id", "left_semi")
    chunks, files = extract_chunks(spark, base, valid, out_dir, sorted(stores) or PROVIDERS, mode)
    values = {attribute: value for attribute, value in values.items() if value is not None}
    counts = publish_messages(spark, own_messages(_by_job(chunks), values, runnable), f"{out_dir}/messages",
                              [r["job_id"] for r in errors.collect()], mode)
    per_job = files.groupBy("job_id").agg(
        F.count("*").alias("files"), F.max("job_batches").alias("tasks"),
        F.count_if(F.col("error").isin("missing", "empty")).alias("files_missing"))
    published = spark.createDataFrame(list(counts.items()), "job_id string, messages long")
    outcomes = (errors.join(per_job, "job_id", "left").join(published, "job_id", "left").fillna(0)
                .select("job_id", F.when(F.col("error").isNull(), "succeeded").otherwise("failed").alias("state"),
                        "error", "files", "tasks", "files_missing", "messages"))
    outcomes.write.mode(mode).parquet(f"{out_dir}/outcomes")
    return spark.read.schema(DOCUMENT_OUTCOME_SCHEMA).parquet(f"{out_dir}/outcomes")


def _write_task_status(chunks: DataFrame, failures: DataFrame, files: DataFrame,
                       task_path: str, job_path: str, jobs: DataFrame) -> None:
    """Per task: files, chunks and failures; per job: state from its tasks.

    ``files`` holds one row per planned file (the staged texts), so the
    plan is not computed again. A task starts with its first file's text and
    ends with its last; a job succeeds once all of its planned tasks ended.
    """
    tasks = files.groupBy("job_id", "batch").agg(
        F.count(F.lit(1)).alias("files"), F.max("job_batches").alias("job_batches"),
        F.timestamp_seconds(F.min("started")).alias("time_started"),
        F.timestamp_seconds(F.max("finished")).alias("time_completed"))
    made = chunks.groupBy("job_id", "batch").agg(F.count(F.lit(1)).alias("objects_extracted"))
    bad = failures.groupBy("job_id", "batch").agg(F.count(F.lit(1)).alias("failed_files"))
    status = (tasks.join(made, ["job_id", "batch"], "left").join(bad, ["job_id", "batch"], "left")
              .select("job_id", "batch", "job_batches", "files",
                      F.coalesce("objects_extracted", F.lit(0)).alias("objects_extracted"),
                      F.coalesce("failed_files", F.lit(0)).alias("failed_files"),
                      "time_started", "time_completed"))
    status.write.mode("errorifexists").parquet(task_path)
    per_job = files.sparkSession.read.parquet(task_path).groupBy("job_id").agg(
        F.sum("objects_extracted").alias("objects_extracted"),
        F.sum("failed_files").alias("failed_files"), F.count(F.lit(1)).alias("tasks"),
        (F.count("time_completed") == F.max("job_batches")).alias("complete"))
    (jobs.select("job_id").join(per_job, "job_id", "left")
     .select("job_id", F.when(F.coalesce("complete", F.lit(True)), "succeeded").otherwise("failed")
             .alias("state"),
             F.coalesce("objects_extracted", F.lit(0)).alias("objects_extracted"),
             F.coalesce("failed_files", F.lit(0)).alias("failed_files"),
             F.coalesce("tasks", F.lit(0)).alias("tasks"))
     .write.mode("errorifexists").parquet(job_path))


def box_document_extraction(spark: SparkSession, base: str) -> DataFrame:
    """Chunk records of every Box document job."""
    return document_extraction(spark, base, "box")


def dropbox_document_extraction(spark: SparkSession, base: str) -> DataFrame:
    """Chunk records of every Dropbox document job."""
    return document_extraction(spark, base, "dropbox")


def drive_document_extraction(spark: SparkSession, base: str) -> DataFrame:
    """Chunk records of every Drive document job."""
    return document_extraction(spark, base, "googledrive")


def document_chunk_messages(spark: SparkSession, base: str) -> DataFrame:
    """Chunk records of all document jobs as JSON messages, one output per job.

    All stores' jobs run as one extraction pass, which publishes the messages.
    """
    out = run_dir(spark, "chunk_messages")
    document_extraction(spark, base, list(PROVIDERS), out)
    return read_messages(spark, f"{out}/messages")


def document_attribute_extraction(spark: SparkSession, base: str,
                                  attributes: Sequence[dict] | str = FILE_ATTRIBUTES,
                                  out_dir: str | None = None) -> DataFrame:
    """All document jobs with messages that hold the listed attributes only."""
    message = attribute_message(spark, attributes)
    chunks = document_extraction(spark, base, list(PROVIDERS),
                                 out_dir or run_dir(spark, "document_attributes"), message)
    return chunks.select("job_id", "fileId", "chunkNumber", message.alias("message"))


def extract_document_text(spark: SparkSession, base: str) -> DataFrame:
    """Text (or an error code) of every fetched file, its format guessed from name and bytes."""
    entries = read_table(spark, base, "file_entries")
    blobs = read_table(spark, base, "file_blobs").dropDuplicates(["file_id"])
    ext = F.lower(F.coalesce(F.col("extension"), F.substring_index("file_name", ".", -1)))
    hint = F.when((F.col("mime_type") == "text/plain") | (ext == "txt"), "txt")
    files = blobs.join(entries.select("file_id", "file_name", hint.alias("hint")), "file_id", "left")
    extracted = docs.extract_text(files)
    return (extracted.join(files.select("file_id", "file_name"), "file_id")
            .select("file_id", "file_name", "text", "error",
                    F.octet_length("text").alias("text_bytes")))


def blank_document_report(spark: SparkSession, base: str) -> DataFrame:
    """Per document job: files that produced chunks, and files dropped by reason.

    Reasons: missing (no bytes fetched), empty (zero bytes), blank (text
    extracted but only whitespace), unsupported (format without text) and
    corrupt (a parse failure).
    """
    manifest = all_manifests(spark, base)
    jobs = read_table(spark, base, "extraction_jobs").where(F.col("source_type").isin(*PROVIDERS))
    texts = fetched_text(spark, base, manifest.join(jobs.select("job_id"), "job_id"))
    blank = F.col("error").isNull() & docs.is_blank(F.col("text"))
    per_job = texts.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("error").isNull() & ~blank).alias("chunked"),
        F.count_if(blank).alias("blank"),
        F.count_if(F.col("error") == "empty").alias("empty"),
        F.count_if(F.col("error") == "missing").alias("missing"),
        F.count_if(F.col("error") == "unsupported_format").alias("unsupported"),
        F.count_if(F.col("error").startswith("corrupt")).alias("corrupt"))
    zero = F.lit(0).cast("long")
    out = jobs.select("job_id", "source_type").join(per_job, "job_id", "left")
    return out.select("job_id", "source_type",
                      *[F.coalesce(c, zero).alias(c) for c in
                        ["files", "chunked", "blank", "empty", "missing", "unsupported", "corrupt"]])
