"""Decoding of prediction-log lines and of scoring-request bodies.

Both are JSON written by other programs and may be malformed.  Decoding is
done with Spark's JSON and Variant functions in their ``try`` forms, so a bad
record becomes NULLs or an error label instead of an exception.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadwatch import FEATURES
from loadwatch.functions.values import DECIMAL_TEXT, finite_or_null, text_to_double

# --------------------------------------------------------------------------
# Prediction-log lines: ["<input file name>", <prediction>]
# --------------------------------------------------------------------------


def prediction_line_items(value: Column) -> Column:
    """The items of a log line as texts, NULL when it is not one JSON array and
    nothing else.  Single quotes are taken too, and numbers keep their text."""
    # Read as the only element of an outer array, as text behind a JSON value would be ignored.
    outer = F.from_json(
        F.concat(F.lit("["), value, F.lit("]")), "array<array<string>>", {"allowSingleQuotes": "true", "mode": "PERMISSIVE"}
    )
    return F.when((F.size(outer) == 1) & value.rlike(r"\]\s*$"), F.get(outer, 0))


def decode_prediction_line(value: Column) -> tuple[Column, Column]:
    """``(inputfile, prediction)`` of a log line.

    ``4.7e+03`` and ``"4700.0"`` both decode.  The prediction is NULL when the
    line is empty, is not an array, has no second element, or that element is
    not a finite number."""
    items = prediction_line_items(value)
    return F.get(items, 0), text_to_double(F.get(items, 1))


# --------------------------------------------------------------------------
# Scoring requests: {"input_data": {"columns": [...], "index": [...], "data": [[...]]}}
# --------------------------------------------------------------------------

REQUEST_ERRORS = (
    "bad_json",
    "missing_input_data",
    "missing_data",
    "missing_index",
    "missing_columns",
    "duplicate_columns",
    "missing_feature",
    "ragged_row",
    "index_length",
)
"""Reasons a request cannot be scored, in the order they are checked."""


def parse_body(body: Column) -> Column:
    """The body as a Variant, NULL when it is not one JSON object and nothing
    else.  It is read as the only element of an array, as text behind a JSON
    value would be ignored.  An object that repeats a key is not valid."""
    outer = F.try_parse_json(F.when(body.rlike(r"\}\s*$"), F.concat(F.lit("["), body, F.lit("]"))))
    return F.when(F.try_variant_get(outer, "$[1]", "variant").isNull(), F.try_variant_get(outer, "$[0]", "variant"))


def request_parts(body: Column, parsed: bool = False) -> dict[str, Column]:
    """The pieces of a request body, each NULL when absent or of the wrong
    type.  With ``parsed`` the column already holds the parsed Variant."""
    doc = body if parsed else parse_body(body)
    return {
        "doc_is_object": F.try_variant_get(doc, "$", "map<string,variant>").isNotNull(),
        "input_is_object": F.try_variant_get(doc, "$.input_data", "map<string,variant>").isNotNull(),
        "data": F.try_variant_get(doc, "$.input_data.data", "array<variant>"),
        "index": F.try_variant_get(doc, "$.input_data.index", "array<string>"),
        "columns": F.try_variant_get(doc, "$.input_data.columns", "array<string>"),
    }


def _row_cells(row: Column) -> Column:
    return F.try_variant_get(row, "$", "array<variant>")


def request_error(parts: dict[str, Column], features=FEATURES) -> Column:
    """The first reason, in :data:`REQUEST_ERRORS` order, that the request
    cannot be scored; NULL for a valid request.  Extra columns are allowed,
    and a NULL or malformed cell is not a request error."""
    data, index, columns = parts["data"], parts["index"], parts["columns"]
    wanted = F.array(*[F.lit(f) for f in features])
    # Each row is converted once; a row that is not an array counts as length -1.
    lengths = F.transform(data, lambda r: F.coalesce(F.size(_row_cells(r)), F.lit(-1)))
    ragged = F.exists(lengths, lambda n: n != F.size(columns))
    return (
        F.when(~parts["doc_is_object"], F.lit("bad_json"))
        .when(~parts["input_is_object"], F.lit("missing_input_data"))
        .when(data.isNull(), F.lit("missing_data"))
        .when(index.isNull(), F.lit("missing_index"))
        .when(columns.isNull(), F.lit("missing_columns"))
        .when(F.size(F.array_distinct(columns)) != F.size(columns), F.lit("duplicate_columns"))
        .when(F.size(F.array_except(wanted, columns)) > 0, F.lit("missing_feature"))
        .when(ragged, F.lit("ragged_row"))
        .when(F.size(index) != F.size(data), F.lit("index_length"))
    )


def cell_text(cells: Column, columns: Column, feature: str) -> Column:
    """Text of the cell bound to ``feature`` by column name, never by
    position; a JSON number gives its digits, a string its content."""
    pos = F.array_position(columns, F.lit(feature)).cast("int")
    return F.when(pos > 0, F.try_variant_get(F.try_element_at(cells, pos), "$", "string"))


def text_number(text: Column) -> Column:
    """A double from cell text holding a finite decimal number; anything else
    (NULL, words, booleans, arrays, ``1e400``) gives NULL."""
    return finite_or_null(F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double")))


def whole_number(x: Column) -> Column:
    """An int from a double without a fraction; a value with one gives NULL."""
    return F.when(x == F.floor(x), x.try_cast("int"))
