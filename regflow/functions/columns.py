"""Column expressions shared by the jobs; all are built-in Spark functions, so they stay in codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a masked company key carries: NN.NNN.NNN/NNNN-NN.
KEY_PUNCTUATION = "./-"

# A start-of-business date must be written exactly like this to count.
START_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def normalize_company_key(key: Column) -> Column:
    """Delete every '.', '/' and '-' from a key; other characters stay and null stays null."""
    return F.translate(key, KEY_PUNCTUATION, "")


def probe_key(key: Column, spread: Column) -> Column:
    """A join key for the probing side of a left join that is never null.

    Rows with a key get ``'k' + key``; rows without one get ``'n' + spread``, a value no
    :func:`build_key` can equal, so they still match nothing but hash across partitions instead
    of all landing in the one partition of null.
    """
    return F.when(key.isNotNull(), F.concat(F.lit("k"), key)).otherwise(
        F.concat(F.lit("n"), F.coalesce(spread.cast("string"), F.lit("")))
    )


def build_key(key: Column) -> Column:
    """The join key of the side being looked up: ``'k' + key``, null for a null key."""
    return F.concat(F.lit("k"), key)


def strip_spaces(value: Column) -> Column:
    """Remove U+0020 spaces at both ends; tabs and other white space stay."""
    return F.btrim(value, F.lit(" "))


def has_content(value: Column) -> Column:
    """True when a value is non-null and not empty once its end spaces are removed."""
    return value.isNotNull() & (strip_spaces(value) != F.lit(""))


def is_valid_activity(element: Column) -> Column:
    """An activity element counts when both its code and its text carry content."""
    return has_content(element.getField("code")) & has_content(element.getField("text"))


def activity_label(code: Column, text: Column) -> Column:
    """'<code> - <text>', untrimmed; null when either part is null."""
    return F.concat(code, F.lit(" - "), text)


def valid_labels(activities: Column) -> Column:
    """The labels of the valid elements of an activity array, in array order; null for a null array."""
    return F.transform(
        F.filter(activities, is_valid_activity),
        lambda e: activity_label(e.getField("code"), e.getField("text")),
    )


def smallest_valid_label(activities: Column) -> Column:
    """The smallest valid label in code-point order, or null when there is none."""
    return F.array_min(valid_labels(activities))


def start_date(value: Column) -> Column:
    """The parsed start date when the text is exactly yyyy-MM-dd and a real calendar date, else null."""
    return F.when(
        value.rlike(START_DATE_PATTERN), F.try_to_date(value, "yyyy-MM-dd")
    )


# A JSON object ends at its closing brace; only JSON white space may follow it.
_OBJECT_END = r"\}[ \t\r\n]*\z"
_STRICT_JSON = {"allowSingleQuotes": "false"}


def is_json_object(body: Column) -> Column:
    """True when the body is a complete JSON document whose top level is an object.

    Spark's JSON readers stop at the end of the first value. So a body that passes the cheap tests is
    also read as the only element of a list and as the only field of an object: whatever follows
    the first object, a closing bracket or brace included, breaks at least one of the two.
    """
    element = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<map<string,string>>", _STRICT_JSON)
    field = F.from_json(F.concat(F.lit('{"v":'), body, F.lit("}")), "v map<string,string>", _STRICT_JSON)
    return (
        F.json_object_keys(body).isNotNull()
        & body.rlike(_OBJECT_END)
        & F.coalesce(F.size(element) == 1, F.lit(False))
        & field["v"].isNotNull()
    )


def is_success(status: Column, body: Column) -> Column:
    """A lookup succeeded when the status is 2xx and the body is a JSON object."""
    return F.coalesce(status.between(200, 299) & is_json_object(body), F.lit(False))


def outcome(status: Column, body: Column) -> Column:
    """Classify an attempt as ok, bad_body, http_error or transport_error."""
    return (
        F.when(status.isNull(), F.lit("transport_error"))
        .when(~status.between(200, 299), F.lit("http_error"))
        .when(is_json_object(body), F.lit("ok"))
        .otherwise(F.lit("bad_body"))
    )


def first_present(*candidates: tuple[str, Column]) -> tuple[Column, Column]:
    """The first non-null candidate and the name of the candidate it came from.

    Only null is skipped: an empty string is a value and wins.
    """
    value = F.coalesce(*[c for _, c in candidates])
    source = F.lit(None).cast("string")
    for name, c in reversed(candidates):
        source = F.when(c.isNotNull(), F.lit(name)).otherwise(source)
    return value, source
