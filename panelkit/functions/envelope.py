"""Expressions that read saved feed pages.

A page body is normally a JSON array ``[metadata, records]`` whose records have fields of the
expected types.  Such records are read straight into typed rows (``plain_records``).  Any other body is
parsed into a VARIANT (``try_parse_json``), and every field is read with ``try_variant_get`` and an
explicit target type, so one malformed field never poisons its neighbours.  No Python runs per row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reasons a saved page is unusable, in the order they are tested.
PAGE_REASONS = ("http", "no_body", "not_json", "not_pair")

_INT_TEXT = r"^[+-]?[0-9]+$"
_DIGITS = r"^[0-9]+$"


def parsed(body: str = "body") -> Column:
    """The body as VARIANT, NULL when it is NULL or not valid JSON.

    The parser stops at the end of the first value, so the body is parsed as the first of two
    elements, with its own hash as the second: any other text after the value keeps the hash from
    being found there.
    """
    mark = F.xxhash64(body)
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit(","), mark.cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(wrapped, "$[1]", "bigint") == mark, F.try_variant_get(wrapped, "$[0]", "variant"))


# A record as typed fields; ``_mark`` is set where a value is given but does not fit.
RECORD = ("struct<countryiso3code:string,date:string,value:decimal(38,18),indicator:struct<id:string>,"
          "unit:string,obs_status:string,decimal:int,_mark:bigint>")
# The start of a usual body up to its first record: a flat metadata object, or null.
_HEAD = r'^\s*\[\s*(?:\{(?:[^"{}\[\]]++|"(?:[^"\\]++|\\.)*+")*+\}|null)\s*,\s*\['
_HEAD_LENGTH, _TAIL_LENGTH = 4000, 100
# Text that the typed reader would take otherwise: a number with group separators, and the start of its own member names.
_GROUPED = r'"value"\s*:\s*"[-+0-9.]+,'
_OWN_NAMES = '"_mark'


def head(body: str = "body") -> Column:
    """The text of a usual body before its first record; empty for any other."""
    return F.regexp_extract(F.left(body, F.lit(_HEAD_LENGTH)), _HEAD, 0)


def plain_records(head: str, body: str = "body") -> Column:
    """``struct<_marked, _bad>``: the records of a usual body as typed rows, followed by one that only has a mark.

    The mark, the body's hash, stands where the body closes its list, so it is only found if all text before is a
    list of records.  ``_bad`` is set if some field does not have its type.
    """
    # Bodies are cut by bytes: places counted in characters are found by walking through the whole text each time.
    data, start = F.col(body).cast("binary"), F.octet_length(head)
    tail = F.regexp_extract(F.substring(data, -_TAIL_LENGTH, _TAIL_LENGTH).cast("string"), r"\]\s*\]\s*$", 0)
    inner = F.substring(data, start + 1, F.octet_length(body) - start - F.octet_length(tail)).cast("string")
    text = F.concat(F.lit('{"_marked":['), inner, F.lit(',{"_mark":'), F.xxhash64(body).cast("string"), F.lit("}]}"))
    usual = (F.col(head) != "") & (tail != "") & ~F.contains(F.col(body), F.lit(_OWN_NAMES)) & ~F.col(body).rlike(_GROUPED)
    return F.from_json(F.when(usual, text), f"_marked array<{RECORD}>, _bad string", {
        "columnNameOfCorruptRecord": "_bad", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def complete_list(plain: str, body: str = "body") -> Column:
    """The records of ``plain_records`` without the mark; NULL unless all of them could be read."""
    rows = F.col(f"{plain}._marked")
    whole = F.col(f"{plain}._bad").isNull() & (F.try_element_at(rows, F.lit(-1))["_mark"] == F.xxhash64(body))
    return F.when(whole, F.slice(rows, F.lit(1), F.size(rows) - 1))


def typed_records(v: Column) -> Column:
    """The records of a body parsed into VARIANT, in the form of RECORD."""
    def typed(r: Column) -> Column:
        value, given = record_field(r, "$.value", "decimal(38,18)"), record_field(r, "$.value", "variant")
        misfit = value.isNull() & given.isNotNull() & ~F.is_variant_null(given)
        text = lambda name: record_field(r, f"$.{name}").alias(name)
        return F.struct(text("countryiso3code"), text("date"), value.alias("value"),
                        F.struct(record_field(r, "$.indicator.id").alias("id")).alias("indicator"), text("unit"),
                        text("obs_status"), record_field(r, "$.decimal", "int").alias("decimal"),
                        F.when(misfit, F.lit(1)).cast("bigint").alias("_mark"))
    return F.transform(records(v), typed)


def is_pair(v: Column) -> Column:
    """True when the JSON value is an array of exactly two elements."""
    elems = F.try_variant_get(v, "$", "array<variant>")
    return F.coalesce(F.size(elems) == 2, F.lit(False))


def page_reason(status: str = "http_status", body: str = "body", v: Column | None = None) -> Column:
    """NULL for a valid page, else the first failing check of PAGE_REASONS."""
    v = parsed(body) if v is None else v
    return (
        F.when(F.col(status) != 200, F.lit("http"))
        .when(F.col(body).isNull(), F.lit("no_body"))
        .when(v.isNull(), F.lit("not_json"))
        .when(~is_pair(v), F.lit("not_pair"))
    )


def metadata(v: Column) -> Column:
    """Element 0 as ``struct<pages: variant>`` when it is a JSON object, else NULL."""
    return F.try_variant_get(v, "$[0]", "struct<pages:variant>")


def records(v: Column) -> Column:
    """Element 1 as an array of VARIANT records; NULL when null or not an array."""
    return F.try_variant_get(v, "$[1]", "array<variant>")


def pages_member(meta: Column) -> Column:
    """The "pages" member of an object metadata as a struct of (kind, text, number)."""
    member = meta.getField("pages")
    return F.struct(
        F.when(member.isNull() | F.is_variant_null(member), F.lit("NULL"))
        .otherwise(F.schema_of_variant(member)).alias("kind"),
        F.try_variant_get(member, "$", "string").alias("text"),
        F.try_variant_get(member, "$", "int").alias("number"),
    )


def advertised_pages(member: Column) -> Column:
    """The page count a page advertises, from ``pages_member``.

    Missing, null, 0 and "" mean 1; a number is truncated to an integer; digit
    text is parsed.  Any other value gives NULL, which marks the page as bad.
    The caller handles non-object metadata (which keeps the previous count).
    """
    kind, text = member.getField("kind"), member.getField("text")
    numeric = kind.startswith("DECIMAL") | kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT",
                                                     "DOUBLE", "FLOAT")
    count = (
        F.when(kind == "NULL", F.lit(1))
        .when(kind == "STRING",
              F.when(text == "", F.lit(1)).when(text.rlike(_DIGITS), text.try_cast("int")))
        .when(numeric, member.getField("number"))
    )
    return F.when(count == 0, F.lit(1)).otherwise(count)


def record_field(r: Column, path: str, type_: str = "string") -> Column:
    return F.try_variant_get(r, path, type_)


def record_value(r: Column, where: Column) -> Column:
    """A record's value; one that is given but does not fit the landing type raises an error naming ``where``."""
    message = F.concat(F.lit("value does not fit decimal(38,18) on page with "), where)
    return F.when(r["_mark"].isNotNull(), F.raise_error(message).cast("decimal(38,18)")).otherwise(r["value"])


def is_int_text(c: Column) -> Column:
    """True for an optionally signed run of decimal digits that fits an INT."""
    return c.rlike(_INT_TEXT) & c.try_cast("int").isNotNull()


def is_blank(c: Column) -> Column:
    """NULL or the empty string (no trimming: blanks are content)."""
    return c.isNull() | (c == "")


def has_bad_date(recs: Column) -> Column:
    """True when some complete record carries a date that is not an integer."""
    def bad(r: Column) -> Column:
        return ~is_blank(r["date"]) & ~is_int_text(r["date"]) & ~is_blank(r["countryiso3code"]) & r["value"].isNotNull()

    return F.coalesce(F.exists(recs, bad), F.lit(False))
