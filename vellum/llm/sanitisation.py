"""Personal data in texts, and the words around it that would give it away."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.llm.tables import stored, table

# What each kind of personal data looks like. Possessive quantifiers and the
# anchors in front keep matching linear in the text: a run of characters that
# fails from its start would fail from every later start as well.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# A text without a match of these plain patterns has no match of the full one.
HINTS = {"email": "@", "ip": ".", "card": None, "phone": "+"}
WORD = r"[\p{L}\p{M}\p{N}]++"
BETWEEN_WORDS = r"[^\p{L}\p{M}\p{N}]++"
# A running sum adds up this many numbers at once, and their sums in the same way, so many times over.
BLOCK, LEVELS = 32, 3
SPAN = "array<struct<start:int,rank:int,kind:string,end:int,value:string>>"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike(
            r"^(?:[0-9]{0,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, as a lambda's argument."""
    return F.transform(F.array(value), body)[0]


def _running_sums(lengths: Column, levels: int = LEVELS) -> Column:
    """Sum of all numbers before each position: that of the whole blocks before, and then within one.

    The sums of blocks are added up in blocks themselves, so each position
    costs the same however many there are.
    """
    def total(start: Column, n: Column) -> Column:
        return F.aggregate(F.slice(lengths, start, n), F.lit(0), lambda a, b: a + b)

    if not levels:
        return F.transform(lengths, lambda _, i: total(F.lit(1), i))
    block = F.lit(BLOCK)
    sums = F.transform(F.sequence(F.lit(0), F.floor(F.size(lengths) / block).cast("int")),
                       lambda b: total(b * block + 1, block))
    return _let(sums, lambda sums: _let(_running_sums(sums, levels - 1), lambda before: F.transform(
        lengths, lambda _, i: before[F.floor(i / block).cast("int")]
        + total(F.floor(i / block).cast("int") * block + 1, i % block))))


def _matches(text: Column, pattern: str) -> Column:
    """All leftmost, non-overlapping matches: array of (start, end, value), in characters.

    Matches and the text between them follow each other, so running sums of
    their lengths give the places.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    return _let(F.struct(values.alias("values"), gaps.alias("gaps")), lambda both: _let(
        _let(F.zip_with(both["gaps"], both["values"],
                        lambda gap, value: F.length(gap) + F.coalesce(F.length(value), F.lit(0))), lambda n: _running_sums(n)),
        lambda before: F.transform(both["values"], lambda value, i: F.struct(
            (before[i] + F.length(both["gaps"][i])).alias("start"),
            (before[i] + F.length(both["gaps"][i]) + F.length(value)).alias("end"),
            value.alias("value")))))


def _likely(kind: str, text: Column) -> Column:
    """Whether a text holds any match of a kind's pattern; plain characters are looked for first."""
    match = text.rlike(PATTERNS[kind])
    return text.contains(HINTS[kind]) & match if HINTS[kind] else match


def personal_spans(text: Column) -> Column:
    """Personal data in a text: array of (start, rank, kind, end, value) in order of start.

    Kinds are email, ip, card and phone. Places count code points, the end is
    exclusive. Matches that fail their kind's check (numbers up to 255, Luhn,
    number of digits) are dropped.
    """
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        spans = F.transform(
            F.filter(_matches(text, pattern), lambda s: _valid(kind, s["value"])),
            lambda s: F.struct(
                s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                s["end"].alias("end"), s["value"].alias("value")))
        found.append(F.when(_likely(kind, text), spans).otherwise(F.array().cast(SPAN)))
    return F.array_sort(F.concat(*found))


def _words(text: Column) -> Column:
    """The distinct words of a text in lower case."""
    return F.array_distinct(F.split(F.lower(text), BETWEEN_WORDS))


def disclosing_terms(mentions: DataFrame, docs: DataFrame, least: float, support: int) -> DataFrame:
    """(entity, term, disclosure): words that tell which personal value a text holds.

    ``mentions`` has the entities and the text of each row that holds any. A
    term discloses an entity to the degree 1 - ln(n(t)/n(t,e)) / ln(N/n(e)):
    the share of the entity's information that the term gives away. n(t,e)
    counts the documents that hold both, wherever they stand, n(e) and n(t)
    those with one of them and N all, copies included everywhere. Pairs in
    fewer than ``support`` distinct texts tell nothing, however often these are
    copied.
    """
    held = (mentions.select(F.xxhash64("text").alias("witness"),
                            F.explode(F.array_distinct("entities")).alias("entity"))
            .groupBy("witness", "entity").agg(F.count("*").alias("copies")))
    # An entity in fewer texts has no pair in enough of them.
    entities = stored(held.groupBy("entity").agg(F.count("*").alias("texts"), F.sum("copies").alias("n_entity"))
                      .where(F.col("texts") >= support).drop("texts"), "entities")
    witnesses = (held.join(entities, "entity", "left_semi")
                 .groupBy("witness").agg(F.collect_list(F.struct("entity", "copies")).alias("entities")))
    texts = mentions.select(F.xxhash64("text").alias("witness"), "text").dropDuplicates(["witness"])
    pairs = (texts.join(witnesses, "witness")
             .select("entities", F.explode(_words(F.col("text"))).alias("term")).where("term != ''")
             .select("term", F.inline("entities"))
             .groupBy("entity", "term").agg(F.count("*").alias("texts"), F.sum("copies").alias("n_both"))
             .where(F.col("texts") >= support).drop("texts"))
    pairs = stored(pairs.join(entities, "entity"), "terms")
    words = docs.select(F.explode(_words(F.col("text"))).alias("term"))
    counts = words.groupBy("term").agg(F.count("*").alias("n_term"))
    told = F.ln(F.greatest(F.col("n_term") / F.col("n_both"), F.lit(1.0)))
    whole = F.ln(F.greatest(docs.count() / F.col("n_entity"), F.lit(1.0)))
    return (pairs.join(counts, "term")
            .withColumn("disclosure", F.when(whole > 0, 1 - told / whole).otherwise(0.0))
            .where(F.col("disclosure") >= least).select("entity", "term", "disclosure"))


def _key() -> Column:
    """Names a row by its id and text; rows equal in both are treated alike anyway."""
    return F.xxhash64("doc_id", "text")


def _found(docs: DataFrame, generalise: float, remove: float, support: int) -> tuple[DataFrame, DataFrame]:
    """Each row's personal spans by key, and the disclosing terms of the rows that have any."""
    text = F.coalesce("text", F.lit(""))
    # Words inside personal values are hidden with them and disclose nothing more.
    rest = text
    for kind, pattern in PATTERNS.items():
        rest = F.when(_likely(kind, rest), _rewritten(
            rest, pattern, lambda v, kind=kind: F.when(_valid(kind, v), " ").otherwise(v))).otherwise(rest)
    spans = stored(docs.select("doc_id", "text", _key().alias("key"), personal_spans(text).alias("spans"))
                   .select("doc_id", "key", "spans", F.when(F.size("spans") > 0, rest).alias("rest")), "spans")
    mentions = spans.where(F.size("spans") > 0).select("key", F.col("rest").alias("text"), F.transform(
        "spans", lambda s: F.xxhash64(s["kind"], s["value"])).alias("entities"))
    terms = disclosing_terms(mentions, docs, generalise, support)
    by_row = (mentions.select("key", F.explode("entities").alias("entity")).distinct().join(terms, "entity")
              .groupBy("key", "term").agg(F.max("disclosure").alias("disclosure"))
              .groupBy("key").agg(F.collect_list("term").alias("terms"),
                                  F.collect_list(F.when(F.col("disclosure") >= remove, F.col("term"))).alias("removed")))
    return spans, by_row


def find_personal_data(docs: DataFrame, generalise: float = 0.75, remove: float = 0.9,
                       support: int = 3) -> DataFrame:
    """(doc_id, spans) of every row: personal data, and words that would disclose it.

    Spans are (start, rank, kind, end); kinds are email, ip, card, phone and
    term. A term is a word that :func:`disclosing_terms` rates ``generalise``
    or more for a personal value of the same row. Null and empty texts have
    no spans. Each row is judged by itself, also where rows share a doc_id.
    """
    spans, by_row = _found(docs, generalise, remove, support)
    words = F.filter(_matches(F.col("text"), WORD), lambda w: F.array_contains("terms", F.lower(w["value"])))
    terms = (docs.select(_key().alias("key"), "text").join(by_row, "key").dropDuplicates(["key"])
             .select("key", F.transform(words, lambda w: F.struct(
                 w["start"].alias("start"), F.lit(len(PATTERNS)).alias("rank"), F.lit("term").alias("kind"),
                 w["end"].alias("end"))).alias("more")))
    own = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"),
                                                  s["kind"].alias("kind"), s["end"].alias("end")))
    return spans.join(terms, "key", "left").select("doc_id", F.when(
        F.col("more").isNull(), own).otherwise(F.array_sort(F.concat(own, "more"))).alias("spans"))


def _rewritten(text: Column, pattern: str, change) -> Column:
    """The text with each match of ``pattern`` replaced by ``change`` of it."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.array_join(F.zip_with(F.split(text, pattern, -1), values, lambda gap, value: F.concat(
        gap, F.when(value.isNull(), "").otherwise(change(value)))), "")


def sanitised(docs: DataFrame, generalise: float = 0.75, remove: float = 0.9, support: int = 3) -> DataFrame:
    """``docs`` with personal data replaced by its kind, and disclosing words made vague or removed.

    All other columns and all rows stay as they are; so do texts without
    findings, null ones included. Words that disclose ``remove`` or more are
    taken out, others become [WORD] or [NUMBER].
    """
    _, by_row = _found(docs, generalise, remove, support)
    names = {c: f"_{c}_of_row" for c in ("key", "terms", "removed")}
    by_row = by_row.withColumnsRenamed(names)
    text = F.col("text")
    joined = docs.withColumn(names["key"], _key()).join(by_row, names["key"], "left")
    vague = F.when(F.col(names["terms"]).isNotNull(), _rewritten(text, WORD, lambda w: F.when(
        F.array_contains(names["removed"], F.lower(w)), "").when(
        F.array_contains(names["terms"], F.lower(w)),
        F.when(w.rlike("^[0-9]+$"), "[NUMBER]").otherwise("[WORD]")).otherwise(w))).otherwise(text)
    for kind, pattern in PATTERNS.items():
        joined = joined.withColumn("text", F.when(_likely(kind, text), _rewritten(
            text, pattern, lambda v: F.when(_valid(kind, v), f"[{kind.upper()}]").otherwise(v))).otherwise(text))
    return joined.withColumn("text", vague).select(docs.columns)


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data of every document: counts by kind, all places, and a digest of the plain ones."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = find_personal_data(table(spark, base, "documents"))
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
              for kind in PATTERNS]
    plain = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
