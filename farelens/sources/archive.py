"""The framed JSON fare archive.

Each archive row is one delivered chunk (path, byte_offset, delivered_at,
body). A body holds records, each followed by the four-character terminator.
A post text may itself contain the terminator, so a plain split can cut a
record in two: a piece that is not a JSON object is joined with the pieces
after it, terminators restored, until the join is a valid object. A piece
that no join repairs is a corrupt record.

All of this is row-local SQL (split, higher-order functions, VARIANT
parsing): no shuffle, no Python, and the work grows only with the rows.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.constants import PRODUCTS, RECORD_TERMINATOR
from farelens.session import spread, take_last_of_repeated_keys

_T = RECORD_TERMINATOR


def _sql_str(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def one_value_sql(expr: str) -> str:
    """SQL that is true when ``expr`` starts and ends like a JSON object and no second value follows the first.

    The JSON functions ignore what follows the first value. Text after it
    breaks the array that the value is wrapped in, unless it closes the array.
    """
    return (
        f"((startswith({expr}, '{{') OR ({expr}) RLIKE '^[ \\\\t\\\\r\\\\n]*\\\\{{') "
        f"AND (endswith({expr}, '}}') OR ({expr}) RLIKE '\\\\}}[ \\\\t\\\\r\\\\n]*$') "
        f"AND json_array_length(concat('[', {expr}, ']')) = 1)"
    )


def wrapped_sql(expr: str) -> str:
    """SQL giving the VARIANT of an object with ``expr`` as its field v, or NULL. Text that closes an array breaks it."""
    return f"try_parse_json(concat('{{\"v\":', {expr}, '}}'))"


def valid_object_sql(expr: str) -> str:
    """SQL that is true when ``expr`` is the text of one JSON object and nothing else.

    Only a text in which an object is followed by the end of an array needs the second parse.
    """
    closes = f"({expr}) RLIKE '\\\\}}[ \\\\t\\\\r\\\\n]*\\\\]'"
    return f"({one_value_sql(expr)} AND (NOT {closes} OR {wrapped_sql(expr)} IS NOT NULL))"


def _first_ends_sql(pieces: str) -> str:
    """SQL giving, for each start piece i, the first end piece j >= i whose
    join (terminators restored) is one valid JSON object, or NULL.

    The inner fold stops parsing once an end is found (IF evaluates only the
    branch it takes). The join is bound to a variable, so that it is made once.
    """
    join = f"array_join(slice({pieces}, i + 1, j - i + 1), {_sql_str(_T)})"
    return (
        f"transform({pieces}, (p, i) -> "
        f"aggregate(sequence(i, size({pieces}) - 1), CAST(NULL AS INT), (acc, j) -> IF(acc IS NOT NULL, acc, "
        f"IF(exists(array({join}), text -> {valid_object_sql('text')}), j, CAST(NULL AS INT)))))"
    )


def _record_spans_sql(ends: str) -> str:
    """SQL giving array<struct<s, e, bad>>: the records of a list of pieces,
    walking the start pieces in order and skipping pieces used by a join.
    A single piece is a single record."""
    e = f"get({ends}, i)"
    return (
        f"IF(size({ends}) < 2, transform({ends}, (e, i) -> named_struct('s', i, 'e', i, 'bad', e IS NULL)), "
        f"aggregate(sequence(0, size({ends}) - 1), "
        f"named_struct('nxt', 0, 'recs', CAST(array() AS ARRAY<STRUCT<s: INT, e: INT, bad: BOOLEAN>>)), "
        f"(st, i) -> IF(i <> st.nxt, st, named_struct('nxt', coalesce({e}, i) + 1, 'recs', "
        f"concat(st.recs, array(named_struct('s', i, 'e', coalesce({e}, i), 'bad', {e} IS NULL))))), "
        f"st -> st.recs))"
    )


def with_records(chunks: DataFrame, body: str = "body") -> DataFrame:
    """Chunks with their body cut at the terminators, `_pieces`, and the `_records` these make.

    A record is a struct of its first and last piece, s and e, and whether it is corrupt, bad.
    """
    take_last_of_repeated_keys(chunks.sparkSession)
    cut = spread(chunks).withColumn("_cut", F.split(F.col(body), re.escape(_T), -1))
    trimmed = F.when(F.element_at("_cut", -1) == "", F.slice("_cut", 1, F.size("_cut") - 1)).otherwise(F.col("_cut"))
    with_ends = cut.withColumn("_pieces", trimmed).drop("_cut").withColumn("_ends", F.expr(_first_ends_sql("_pieces")))
    return with_ends.withColumn("_records", F.expr(_record_spans_sql("_ends"))).drop("_ends")


def raw_text(record: Column) -> Column:
    """The text of one of a chunk's `_records`, terminators inside it restored."""
    return F.array_join(F.slice("_pieces", record["s"] + 1, record["e"] - record["s"] + 1), _T)


def split_records(chunks: DataFrame, body: str = "body") -> DataFrame:
    """One row per archived record of each chunk.

    Adds record_no (0-based within the body), raw (the record text without
    its terminator, untrimmed), corrupt, and rec: the record parsed as a
    VARIANT (NULL when corrupt). Other chunk columns are kept. Of a key that
    a record repeats, the last value counts.
    """
    keep = [c for c in chunks.columns if c != body]
    texts = F.transform("_records", lambda r: F.struct(raw_text(r).alias("raw"), r["bad"].alias("corrupt")))
    parsed = F.transform(texts, lambda r: F.struct(
        r["raw"].alias("raw"), r["corrupt"].alias("corrupt"), F.when(~r["corrupt"], F.try_parse_json(r["raw"])).alias("rec")))
    # Parsed inside the list, a record is parsed once, whatever later filters and columns read of it. The outer
    # form gives a row without record for an empty list; the other form would parse every body once more to skip it.
    rows = with_records(chunks, body).select(*keep, F.posexplode_outer(parsed).alias("record_no", "_record"))
    return rows.where(F.col("record_no").isNotNull()).select(*keep, "record_no", "_record.raw", "_record.corrupt", "_record.rec")


def erase_account(chunks: DataFrame, account: str) -> DataFrame:
    """The chunks without the records that one account posted; chunks that hold nothing else disappear.

    A corrupt record may be a cut-off post, so it goes if its text names the
    account anywhere. All other text stays as it is. No row is shuffled.
    """
    raw = raw_text
    author = lambda r: F.try_variant_get(F.try_parse_json(raw(r)), "$.user.screen_name", "string")
    erased = lambda r: F.coalesce(F.when(r["bad"], raw(r).contains(account)).otherwise(author(r) == account), F.lit(False))
    ended = lambda r: F.when((r["e"] < F.size("_pieces") - 1) | F.col("body").endswith(_T), F.lit(_T)).otherwise("")
    marked = with_records(chunks).withColumn("_records", F.transform("_records", lambda r: F.struct(
        erased(r).alias("erased"), F.concat(raw(r), ended(r)).alias("text"))))
    kept = F.filter("_records", lambda r: ~r["erased"])
    touched = F.coalesce(F.exists("_records", lambda r: r["erased"]), F.lit(False))
    # What is left of a chunk is a list of one body or none, which keeps filters from parsing the chunk again.
    left = F.when(~touched, F.array(F.struct("body"))).when(
        F.size(kept) > 0, F.array(F.struct(F.array_join(F.transform(kept, lambda r: r["text"]), "").alias("body"))))
    rows = marked.select(*[c for c in chunks.columns if c != "body"], F.explode_outer(left).alias("_left"))
    return rows.where(F.col("_left").isNotNull()).select(*["_left.body" if c == "body" else c for c in chunks.columns])


def field(path: str, sql_type: str, rec: str = "rec") -> Column:
    """A field of the parsed record, cast to sql_type; NULL when absent or null."""
    return F.expr(f"try_variant_get({rec}, {_sql_str(path)}, {_sql_str(sql_type)})")


def product_path(product: str) -> str:
    """Path of a top-level key in bracket form, safe for any product name."""
    return "$['" + product.replace("\\", "\\\\").replace("'", "\\'") + "']"


def scan_archive(chunks: DataFrame) -> DataFrame:
    """Archive records with id and timestamp text: the archive read as a table."""
    recs = split_records(chunks)
    return recs.select(
        "path", "byte_offset", "record_no",
        field("$.id", "bigint").alias("id"),
        field("$.timestamp", "string").alias("ts_text"),
        "corrupt",
    )


def period_chunks(chunks: DataFrame, prefix: str) -> DataFrame:
    """Chunks delivered into the folders under one path prefix, e.g. '2024/02/'."""
    return chunks.where(F.col("path").startswith(prefix))


def corrupt_records(chunks: DataFrame) -> DataFrame:
    """Records that are not JSON objects, with their raw text and origin."""
    return split_records(chunks).where("corrupt").select("path", "byte_offset", "record_no", "raw")


def observation_fields(products=PRODUCTS) -> list[Column]:
    """Id, ingest time, text, each product's [low, high] and the point of a parsed record."""
    return [
        field("$.id", "bigint").alias("id"),
        field("$.timestamp", "string").alias("timestamp"),
        field("$.text", "string").alias("text"),
        *[field(product_path(p), "array<double>").alias(p) for p in products],
        field("$.geo.coordinates", "array<double>").alias("coordinates"),
    ]


def observation_row(products=PRODUCTS) -> Column:
    """The observation fields as columns that are read from the record once.

    As plain columns they would be read again by every filter on them. A
    generator of one row keeps such filters above it.
    """
    return F.inline_outer(F.array(F.struct(*observation_fields(products))))


def project_observations(records: DataFrame, products=PRODUCTS, keep: tuple[str, ...] = ()) -> DataFrame:
    """The observation fields of each record, its origin and the chunk columns named in keep.

    ``records`` is the output of split_records; corrupt records are left out.
    """
    return records.where(~F.col("corrupt")).select(
        "path", "byte_offset", "record_no", *keep, observation_row(products))


def complete_mask(products=PRODUCTS) -> Column:
    """True for observations holding all analysed fields and a full point."""
    cond = F.col("timestamp").isNotNull() & F.col("text").isNotNull() & F.col("coordinates").isNotNull()
    for p in products:
        cond = cond & F.col(p).isNotNull()
    coords = F.col("coordinates")
    return cond & (F.size(coords) >= 2) & F.get(coords, 0).isNotNull() & F.get(coords, 1).isNotNull()


def drop_incomplete(observations: DataFrame, products=PRODUCTS) -> DataFrame:
    """Observations lacking none of the analysed fields; repeats are kept."""
    return observations.where(complete_mask(products))
