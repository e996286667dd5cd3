"""Column rules: typed reads of raw text, contact cleaning, weeks and flags.

Every rule here is a built-in Spark expression, so it runs inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.schema import (
    DIGITS_PATTERN, EMAIL_PATTERN, ID_TYPE, ISO_DATE_PATTERN, LINE_REVENUE_TYPE,
    MONEY_PATTERN, MONEY_TYPE, PHONE_PLACEHOLDERS, QUANTITY_TYPE, WHOLE_PATTERN,
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_match(c: Column | str, pattern: str) -> Column:
    """True when the entire value matches; false for NULL.

    ``rlike`` searches and ``$`` matches before a final newline, so the pattern
    is anchored with ``\\A`` and ``\\z``.
    """
    return F.coalesce(_col(c).rlike(r"\A(?:" + pattern + r")\z"), F.lit(False))


def is_digits(c: Column | str) -> Column:
    return whole_match(c, DIGITS_PATTERN)


def is_money_text(c: Column | str) -> Column:
    return whole_match(c, MONEY_PATTERN)


def is_whole_text(c: Column | str) -> Column:
    return whole_match(c, WHOLE_PATTERN)


def to_id(c: Column | str) -> Column:
    """Text read as a number and rounded half away from zero to decimal(38,0).

    Surrounding white space is ignored; a sign, decimal point or exponent is
    accepted. NULL when the text is not a number or needs more than 38 digits.
    """
    return _col(c).try_cast(ID_TYPE)


def to_money(c: Column | str) -> Column:
    """Text read as a number and rounded half away from zero to decimal(18,2)."""
    return _col(c).try_cast(MONEY_TYPE)


def to_quantity(c: Column | str) -> Column:
    """Text read as a number and rounded half away from zero to decimal(18,0)."""
    return _col(c).try_cast(QUANTITY_TYPE)


def strict_date(c: Column | str) -> Column:
    """The date when the whole text is yyyy-mm-dd and a real calendar day."""
    c = _col(c)
    return F.when(whole_match(c, ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def blank_to_null(c: Column | str) -> Column:
    """Trim spaces (only spaces) at both ends; NULL when nothing is left."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def clean_phone(c: Column | str) -> Column:
    """Remove every double quote, trim spaces, and map placeholders to NULL.

    The kept value retains its case; tabs and inner characters are untouched.
    Applying the rule to its own output changes nothing.
    """
    p = F.trim(F.replace(_col(c), F.lit('"'), F.lit("")))
    return F.when(~F.upper(p).isin(*PHONE_PLACEHOLDERS), p)


def clean_email(c: Column | str) -> Column:
    """Trim spaces and lower-case; NULL unless the whole value is a plain address."""
    e = F.lower(F.trim(_col(c)))
    return F.when(whole_match(e, EMAIL_PATTERN), e)


def week_start(c: Column | str) -> Column:
    """The Monday on or before the date, whatever the session's week settings."""
    d = _col(c)
    return F.date_sub(d, F.weekday(d))


def top_seller_flag(measure: Column | str, group: Column | str | list) -> Column:
    """1 where the measure equals the greatest value of its group, else 0.

    Every tied leader gets 1; a NULL measure gets 0. NULL group keys form one
    group, as in SQL windows.
    """
    groups = group if isinstance(group, list) else [group]
    m = _col(measure)
    best = F.max(m).over(Window.partitionBy(*[_col(g) for g in groups]))
    return F.when(m == best, F.lit(1)).otherwise(F.lit(0))


def items_json_sentinel(c: Column | str) -> Column:
    """The text wrapped as ``[<text>\n,<hash of text>]`` and parsed.

    Spark's parser stops after the first value, so the item text is parsed as
    the first element of a two-element array whose second element is a hash
    of the text itself: trailing text shifts or breaks that second element.
    Use with :func:`items_from_sentinel`.
    """
    text = _col(c)
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("\n,"), F.xxhash64(text).cast("string"),
                                     F.lit("]")))


def items_from_sentinel(wrapped: Column | str, text: Column | str) -> Column:
    """The parsed item JSON from :func:`items_json_sentinel`, or NULL when the
    text was not exactly one JSON value."""
    w = _col(wrapped)
    intact = (F.try_variant_get(w, "$[2]", "variant").isNull()
              & (F.try_variant_get(w, "$[1]", "bigint") == F.xxhash64(_col(text))))
    return F.when(F.coalesce(intact, F.lit(False)), F.try_variant_get(w, "$[0]", "variant"))


def parse_items(c: Column | str) -> Column:
    """Parse item JSON text into a variant, strictly.

    The text must be exactly one JSON value: surrounding white space is fine,
    trailing text or a repeated object key gives NULL, and a JSON null stays a
    JSON null. Where a DataFrame step is available, prefer
    :func:`with_parsed_items`, which parses each text once.
    """
    return items_from_sentinel(items_json_sentinel(c), c)


def with_parsed_items(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add column ``out`` with the strictly parsed item JSON of column ``text``.

    The wrapped parse is its own projection, and the optimizer keeps an
    expensive expression referenced twice out of the next projection, so each
    text is parsed exactly once per row.
    """
    staged = df.withColumn("_items_sentinel", items_json_sentinel(text))
    return staged.withColumn(out, items_from_sentinel("_items_sentinel", text)).drop("_items_sentinel")


def items_array(items: Column | str) -> Column:
    """The parsed items as ``array<variant>`` when they are a JSON array, else NULL."""
    return F.try_variant_get(_col(items), "$", "array<variant>")


def items_fields(items: Column | str) -> Column:
    """The parsed items as an array of structs that hold the four item fields, else NULL.

    An element that is no object gives a NULL struct. Filters repeat what they
    test, and a field of a struct is far cheaper to read again than one of the item.
    """
    return F.try_variant_get(
        _col(items), "$", "array<struct<product_id:variant,product_name:variant,quantity:variant,price:variant>>")


def field_text(item: Column | str, key: str) -> Column:
    """A JSON object field's value as text: strings as they are, numbers in
    plain notation (very large ones keep their exponent); NULL for missing keys, JSON nulls and non-object elements. Keys are
    case-sensitive."""
    return plain_text(F.try_variant_get(_col(item), f"$.{key}", "string"), F.try_variant_get(_col(item), f"$.{key}", "variant"))


def plain_text(text: Column, value: Column) -> Column:
    """The text of a JSON value, with a number in plain notation, as :func:`field_text` gives it."""
    number = F.schema_of_variant(value) == "DOUBLE"
    plain = F.regexp_replace(text.try_cast("decimal(38,9)").cast("string"), F.lit("\\.?0+$"), F.lit(""))
    return F.when((text.contains("E") | text.endswith(".0")) & number, F.coalesce(plain, text)).otherwise(text)


def json_kind(v: Column | str) -> Column:
    """Upper-case JSON kind of a variant: OBJECT..., ARRAY..., STRING, VOID, ..."""
    return F.schema_of_variant(_col(v))


def line_revenue(quantity: Column | str, unit_price: Column | str) -> Column:
    """Quantity times unit price as decimal(20,2); NULL when it does not fit."""
    return (_col(quantity) * _col(unit_price)).try_cast(LINE_REVENUE_TYPE)
