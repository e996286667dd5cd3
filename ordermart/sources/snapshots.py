"""Delivered CSV snapshot files: strict decoding, validation and fingerprints.

A snapshot file arrives as one row (file_name, delivered_at, content bytes).
Records are cut out of the decoded text with two possessive regular
expressions (records, then fields), evaluated JVM-side by
``regexp_extract_all``: possessive quantifiers never backtrack, so a quoted
items field with thousands of doubled quotes costs linear time and no stack.

CSV dialect: optional UTF-8 byte order mark, comma separator, double-quote
quoting with doubled quotes inside, no backslash escape, LF or CRLF record
ends, newlines allowed inside quotes. A final record end adds no record; a
blank line is a record of one empty field. A quote opens a quoted field only
at the start of a field. An unclosed quote or text after a closing quote makes
its record malformed, and no other.

One file is decoded by one task, like Spark's own multi-line CSV reader; a
large snapshot should be delivered as several files. Records are exploded
right after decoding, so every later step is spread over rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.schema import RAW_COLUMNS

_QUOTED = r'(?:"[^"]*+")++'
# A carriage return without a line feed is data.
_PLAIN = r'(?:[^",\r\n]|\r(?!\n))(?:[^,\r\n]|\r(?!\n))*+'
# A field as far as it goes, right or wrong: text may follow a closing quote,
# and a quote that is never closed takes the rest of the file.
_FIELD = f'(?:{_QUOTED}(?!")(?:[^,\\r\\n]|\\r(?!\\n))*+|(?:"[^"]*+")*+"[^"]*+\\z|{_PLAIN}|)'
# One record and its line end; possessive, so it never backtracks. Together the
# records cover the whole text.
RECORD_PATTERN = f"{_FIELD}(?:,{_FIELD})*+(?:\\r?\\n|\\z)"
# One field followed by its comma (a comma is appended to every record).
FIELD_PATTERN = f'(?:{_QUOTED}|[^",][^,]*+|),'

# Reference SQL (DuckDB, over ``snapshot_files``) for the byte-level jobs.
SOURCE_FINGERPRINT_SQL = """
SELECT file_name, timezone('UTC', delivered_at) AS delivered_at,
       octet_length(content) AS bytes, sha256(content) AS sha256
FROM snapshot_files
"""

REPEATED_SNAPSHOT_FILES_SQL = """
WITH f AS (
  SELECT file_name, delivered_at, sha256(content) AS sha256, octet_length(content) AS bytes
  FROM snapshot_files),
r AS (
  SELECT file_name, sha256,
         first_value(file_name) OVER (PARTITION BY sha256, bytes
                                      ORDER BY delivered_at, file_name) AS first_file_name,
         row_number() OVER (PARTITION BY sha256, bytes ORDER BY delivered_at, file_name) AS k
  FROM f)
SELECT file_name, first_file_name, sha256 FROM r WHERE k > 1
"""

# The whole text splits into runs outside strings and complete JSON strings
# without raw control characters (JSON requires those to be escaped, but the
# path reader tolerates them).
JSON_STRINGS_CLEAN = r'\A(?:[^"]++|"(?:[^"\\\x00-\x1f]++|\\.)*+")*+\z'

VALIDATION_RULES = ("encoding", "header", "field_count", "items_json", "items_array", "no_records")


def _unquote(token: Column) -> Column:
    """A field token without its trailing comma, quotes removed and doubled
    quotes made single."""
    raw = F.substring(token, F.lit(1), F.length(token) - 1)
    inner = F.substring(raw, F.lit(2), F.length(raw) - 2)
    return F.when(raw.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(raw)


def decode_files(files: DataFrame) -> DataFrame:
    """One row per file with its records decoded, before any explode.

    Columns: file_name, record_strings (the records as text, header first) and
    records: array of struct(fields array<string>, malformed boolean,
    bad_bytes boolean), in the same order.
    """
    raw_text = F.col("content").cast("string")
    utf8 = F.is_valid_utf8(raw_text)
    # In a file with bad bytes a replacement character marks a bad record, so
    # those that the file really holds give way first; its text is never kept.
    marked = F.make_valid_utf8(F.replace(raw_text, F.lit("\ufffd"), F.lit("\ufffc")))
    decoded = files.select(
        "file_name",
        utf8.alias("_utf8"),
        F.regexp_replace(F.when(utf8, raw_text).otherwise(marked), F.lit("\\A\ufeff"), F.lit("")).alias("_text"))
    matches = F.regexp_extract_all(F.col("_text"), F.lit(RECORD_PATTERN), F.lit(0))
    # The expression always ends with one empty match at the end of the text.
    records = F.slice(matches, 1, F.greatest(F.array_size(matches) - 1, F.lit(0)))
    split = decoded.select(
        "file_name", "_utf8",
        F.transform(records, lambda r: F.struct(
            r.alias("record"),
            F.regexp_replace(r, F.lit("\\r?\\n\\z"), F.lit("")).alias("body"))).alias("_records"))
    tokenized = split.select(
        "file_name", "_utf8",
        F.transform("_records", lambda r: F.struct(
            r["record"].alias("record"), r["body"].alias("body"),
            F.regexp_extract_all(F.concat(r["body"], F.lit(",")), F.lit(FIELD_PATTERN), F.lit(0))
            .alias("tokens"))).alias("_records"))
    return tokenized.select(
        "file_name",
        F.transform("_records", lambda r: r["record"]).alias("record_strings"),
        F.transform("_records", lambda r: F.struct(
            F.transform(r["tokens"], _unquote).alias("fields"),
            (F.aggregate(r["tokens"], F.lit(0).cast("bigint"), lambda acc, t: acc + F.length(t))
             != F.length(r["body"]) + 1).alias("malformed"),
            (~F.col("_utf8") & r["record"].contains("\ufffd")).alias("bad_bytes"))).alias("records"))


def _json_complete(text: Column) -> Column:
    """True when the text is one complete JSON value (surrounding white space
    allowed, trailing text not, repeated object keys accepted).

    The text is read as the first element of an array whose second element is
    a hash of the text; trailing text breaks or shifts that second element.
    """
    tag = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit("\n,"), tag, F.lit("]"))
    strict = {"allowSingleQuotes": "false", "allowUnquotedControlChars": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(wrapped, "array<string>", strict)
    return F.coalesce((F.size(parsed) == 2) & (F.try_element_at(parsed, F.lit(2)) == tag) & text.rlike(JSON_STRINGS_CLEAN),
                      F.lit(False))


def _header() -> Column:
    return F.array(*[F.lit(c) for c in RAW_COLUMNS])


def _eight(r: Column) -> Column:
    return (F.array_size(r["fields"]) == len(RAW_COLUMNS)) & ~r["malformed"]


def _count(arr: Column, cond) -> Column:
    return F.array_size(F.filter(arr, cond)).cast("bigint")


def validation_counts(files: DataFrame) -> DataFrame:
    """Per file: violations of each loader rule and the number of records.

    Columns: file_name, source_rows, and one bigint column per rule in
    ``VALIDATION_RULES``. The rules are evaluated on each file's decoded
    record array before anything is exploded, so validation is a single map
    over the files, with no shuffle.
    """
    return _file_checks(files).select("file_name", "source_rows", *VALIDATION_RULES)


def snapshot_validate(files: DataFrame) -> DataFrame:
    """One row per file and violated rule with its number of violations.

    A file is valid when it has no row here.
    """
    counts = validation_counts(files)
    stacked = counts.select("file_name", F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).alias("violations")) for r in VALIDATION_RULES
    ])).alias("v"))
    return (stacked.select("file_name", "v.rule", "v.violations")
            .where(F.col("violations") > 0))


def file_validity(files: DataFrame) -> DataFrame:
    """Per file: valid, and source_rows (records after the header) when valid."""
    checks = _file_checks(files)
    return checks.select("file_name", "valid",
                         F.when(F.col("valid"), F.col("source_rows")).alias("source_rows"))


def source_fingerprint(files: DataFrame) -> DataFrame:
    """Byte size and SHA-256 of each file's exact bytes; nothing is decoded."""
    return files.select("file_name", "delivered_at",
                        F.length("content").cast("bigint").alias("bytes"),
                        F.sha2(F.col("content"), 256).alias("sha256"))


def repeated_snapshot_files(files: DataFrame) -> DataFrame:
    """Files whose bytes repeat an earlier delivered file (by delivered_at,
    then file_name), with the earliest file of the same bytes.

    The earliest file per digest is an aggregate, so a digest shared by a third
    of all files is combined map-side; the join back streams that hot key
    against a single row.
    """
    prints = source_fingerprint(files).select("file_name", "delivered_at", "sha256", "bytes")
    firsts = (prints.groupBy("sha256", "bytes")
              .agg(F.min(F.struct("delivered_at", "file_name")).alias("_first")))
    return (prints.join(firsts, ["sha256", "bytes"])
            .where(F.col("file_name") != F.col("_first.file_name"))
            .select("file_name", F.col("_first.file_name").alias("first_file_name"), "sha256"))


def _file_checks(files: DataFrame) -> DataFrame:
    """Per file: its record strings plus the rule counts and strict acceptance.

    Columns: file_name, record_strings (array<string>, header first),
    source_rows, one count per rule in ``VALIDATION_RULES``, valid (no rule
    violated) and accepted (a strict reader takes it: UTF-8, exact header,
    eight fields everywhere). Evaluated once per file, with no shuffle.

    Callers select rows with ``posexplode(when(flag, records))`` rather than a
    filter: a filter on these columns would be pushed below the projection
    and re-evaluate the array functions row by row, which is far slower.
    """
    dec = decode_files(files)
    recs = F.col("records")
    body = F.slice(recs, 2, F.greatest(F.array_size(recs) - 1, F.lit(0)))
    header = F.get(recs, 0)
    header_ok = F.coalesce((header["fields"] == _header()) & ~header["malformed"], F.lit(False))

    def items(r: Column) -> Column:
        return F.get(r["fields"], len(RAW_COLUMNS) - 1)

    n = F.array_size(body).cast("bigint")
    counts = dec.select(
        "file_name", "record_strings", "records",
        n.alias("source_rows"),
        _count(recs, lambda r: r["bad_bytes"]).alias("encoding"),
        (~header_ok).cast("bigint").alias("header"),
        _count(body, lambda r: ~_eight(r)).alias("field_count"),
        _count(body, lambda r: _eight(r) & ~_json_complete(items(r))).alias("items_json"),
        _count(body, lambda r: _eight(r) & _json_complete(items(r))
               & (F.coalesce(F.json_array_length(items(r)), F.lit(0)) == 0)).alias("items_array"),
        (n == 0).cast("bigint").alias("no_records"),
        header_ok.alias("_header_ok"))
    valid = sum((F.col(r) for r in VALIDATION_RULES[1:]), F.col(VALIDATION_RULES[0])) == 0
    accepted = F.col("_header_ok") & (F.col("encoding") == 0) & (F.col("field_count") == 0)
    return counts.select("file_name", "record_strings", "source_rows", *VALIDATION_RULES,
                         valid.alias("valid"), accepted.alias("accepted"))


def accepted_records(files: DataFrame, flag: str = "accepted") -> DataFrame:
    """Body records (file_name, record_number from 1, eight text columns) of
    the files whose ``flag`` (accepted or valid) is true."""
    checked = _file_checks(files)
    strings = F.col("record_strings")
    body = F.slice(strings, 2, F.greatest(F.array_size(strings) - 1, F.lit(0)))
    rows = checked.select("file_name", F.posexplode(F.when(F.col(flag), body)).alias("i", "_record"))
    text = F.regexp_replace("_record", F.lit("\\r?\\n\\z"), F.lit(""))
    fields = F.transform(F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(FIELD_PATTERN), F.lit(0)),
                         _unquote)
    return rows.select("file_name", (F.col("i") + 1).cast("bigint").alias("record_number"),
                       *[F.get(fields, i).alias(c) for i, c in enumerate(RAW_COLUMNS)])


def csv_strict_scan(files: DataFrame) -> DataFrame:
    """Records of every file a strict reader accepts, as eight text columns.

    A file is read only when it decodes as UTF-8, its first record is exactly
    the header and every later record has exactly eight fields; JSON is not
    checked. Empty fields stay empty strings and nothing is trimmed. Files are
    checked and their records exploded in one pass, with no join back.
    """
    return accepted_records(files, "accepted")


def snapshot_changes(files: DataFrame) -> DataFrame:
    """What each valid delivery changes when it replaces the previous one.

    Valid deliveries are taken in order (delivered_at, file_name) and each is
    compared with the valid delivery before it, by raw order_id text: ids only
    in the new file are added, ids only in the previous one dropped, ids in
    both are changed when their records differ (as a multiset, so a repeated
    record counts) and unchanged otherwise. The first valid delivery has no
    previous file and adds all its ids.

    Deliveries are checked once, in one pass over the files, and the records
    of valid ones are exploded in the same pass. Records are reduced per
    (file, order id) to a count and two independent
    64-bit hash sums of their fields (summed as decimals, so they never wrap), an order-free fingerprint that
    combines map-side, so a hot order id never gathers its records in one
    place.
    """
    checks = _file_checks(files).select("file_name", "valid")
    delivered = files.select("file_name", "delivered_at")
    # The previous valid delivery of every file. Nothing filters on validity:
    # only valid deliveries have exploded records, so the inner join with
    # their counts below keeps exactly them.
    before = Window.orderBy("delivered_at", "file_name").rowsBetween(Window.unboundedPreceding, -1)
    pairs = (delivered.join(checks, "file_name")
             .select("file_name",
                     F.when(F.col("valid"),
                            F.last(F.when(F.col("valid"), F.col("file_name")), ignorenulls=True)
                            .over(before)).alias("previous_file_name")))
    records = accepted_records(files, "valid")
    fields = [F.col(c) for c in RAW_COLUMNS]
    per_id = (records.groupBy("file_name", "order_id")
              .agg(F.count(F.lit(1)).alias("n"),
                   F.sum(F.xxhash64(*fields).cast("decimal(20,0)")).alias("h1"),
                   F.sum(F.xxhash64(F.lit("other"), *fields).cast("decimal(20,0)")).alias("h2")))
    current = per_id.join(pairs, "file_name")
    previous = per_id.join(pairs.withColumnRenamed("file_name", "next_file_name")
                           .withColumnRenamed("previous_file_name", "file_name"), "file_name") \
        .select(F.col("next_file_name").alias("file_name"), "order_id",
                F.col("n").alias("p_n"), F.col("h1").alias("p_h1"), F.col("h2").alias("p_h2"))
    both = current.join(previous, ["file_name", "order_id"], "full")
    same = ((F.col("n") == F.col("p_n")) & (F.col("h1") == F.col("p_h1")) & (F.col("h2") == F.col("p_h2")))
    classified = both.select(
        "file_name",
        F.when(F.col("p_n").isNull(), "added").when(F.col("n").isNull(), "dropped")
        .when(same, "unchanged").otherwise("changed").alias("change"))
    counts = classified.groupBy("file_name").agg(
        *[F.count_if(F.col("change") == c).alias(c) for c in ("added", "dropped", "changed", "unchanged")])
    return pairs.join(counts, "file_name").select(
        "file_name", "previous_file_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("added", "dropped", "changed", "unchanged")])
