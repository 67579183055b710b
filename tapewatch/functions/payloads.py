"""The JSON message format: strict parsing, field validation and writing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tapewatch.schemas import LONG, PRICE, TEXT, TIME, columns

# What counts as a price, as a number or a token in JSON and as a time, and how times are written.
_NUMBER_PATTERN = r"^([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))?\z"
_SHORT_NUMBER_PATTERN = r"^[+-]?\d{1,15}(\.\d{0,15})?\z"
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_JSON_TOKEN_PATTERN = rf'{_JSON_STRING_PATTERN}|[{{}}\[\],]|[^"{{}}\[\],]++'
_TIMESTAMP_NTZ_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?\z"
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"
_MILLIS_TIMESTAMP_LENGTH = len("2000-01-01T00:00:00.000")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def quote_numbers(text: Column, fields: list[str]) -> Column:
    """Put the numbers of these fields in quotes, or parsing would pass them through a double."""
    after_name = rf'("(?:{"|".join(fields)})"\s*:\s*)'
    return F.regexp_replace(
        text, rf"{after_name}({_JSON_NUMBER_PATTERN})(?=\s*[,}}])", '$1"$2"'
    )


def parse_json_object(text: Column, fields: StructType) -> Column:
    """The top-level ``fields`` of ``text``, or null unless all of it is one JSON object.

    ``from_json`` stops at the end of the first value and would accept whatever follows. So the text
    is parsed inside an envelope that ends with the text's own hash: the parser only gets there if
    nothing was left over.
    """
    seal = F.xxhash64(text)
    envelope = F.concat(
        F.lit('{"body":['), text, F.lit('],"seal":'), seal.cast(TEXT), F.lit("}")
    )
    layout = columns(body=ArrayType(fields), seal=LONG, damage=TEXT)

    def opened(parsed: Column) -> Column:
        intact = parsed["damage"].isNull() & (parsed["seal"] == seal)
        return F.when(intact & (F.size(parsed["body"]) == 1), parsed["body"][0])

    return F.transform(
        F.array(F.from_json(envelope, layout, _STRICT_JSON_OPTIONS)), opened
    )[0]


def extract_raw_members(text: Column) -> Column:
    """The ``name`` and the ``value``, as written, of each top-level member of a valid JSON object.

    The parser reprints what is no string. This is exact but slower, for the few texts that need it.
    """

    def depth_and_cuts(depth: Column, cuts: Column) -> Column:
        return F.struct(depth.alias("depth"), cuts.alias("cuts"))

    def members(tokens: Column) -> Column:
        def advance(state: Column, place: Column) -> Column:
            opens = tokens[place].isin("{", "[")
            closes = tokens[place].isin("}", "]")
            depth = state.depth + opens.cast("int") - closes.cast("int")
            at_top = (opens | (tokens[place] == ",")) & (depth == 1) | closes & (
                depth == 0
            )
            cuts = F.when(at_top, F.array_append(state.cuts, place)).otherwise(
                state.cuts
            )
            return depth_and_cuts(depth, cuts)

        def between(cuts: Column) -> Column:
            def member(low: Column, high: Column) -> Column:
                return F.array_join(F.slice(tokens, low + 2, high - low - 1), "")

            return F.zip_with(
                *[F.slice(cuts, first, F.size(cuts) - 1) for first in (1, 2)], member
            )

        places = F.sequence(F.lit(0), F.size(tokens) - 1)
        start = depth_and_cuts(F.lit(0), F.array().cast("array<int>"))
        return F.aggregate(places, start, advance, lambda state: between(state.cuts))

    def named(member: Column) -> Column:
        name, value = (
            F.regexp_extract(member, rf"(?s)({_JSON_STRING_PATTERN})\s*:\s*(.*\S)", n)
            for n in (1, 2)
        )
        return F.struct(
            F.get_json_object(name, "$").alias("name"), value.alias("value")
        )

    tokens = F.regexp_extract_all(text, F.lit(_JSON_TOKEN_PATTERN), 0)
    return F.transform(F.transform(F.array(tokens), members)[0], named)


def get_raw_non_string_value(members: Column, name: str) -> Column:
    """The text of the last of ``raw_members`` with this name; null if it is a string or null."""
    value = F.try_element_at(
        F.filter(members, lambda member: member["name"] == name), F.lit(-1)
    )
    return F.nullif(
        F.regexp_extract(value["value"], r'(?s)^(?!"|null).*', 0), F.lit("")
    )


def parse_price(text: Column) -> Column:
    """A written number rounded half away from zero to cents; null if it is none or too large."""
    sign, whole, fraction, exponent = (
        F.regexp_extract(text, _NUMBER_PATTERN, n) for n in range(1, 5)
    )
    digits = F.regexp_replace(F.concat(whole, fraction), "^0+", "")
    # Any other number is 0.digits times a power of ten, and only eleven digits can matter.
    shift = F.length(digits) - F.length(fraction)
    power = F.coalesce(exponent.try_cast("double"), F.lit(0)) + shift
    shortened = F.format_string("%s0.%.11se%d", sign, digits, power.try_cast("int"))
    other = F.when((digits == "") | (power < -2), "0").when(
        power <= PRICE.precision, shortened
    )
    return (
        F.when(text.rlike(_SHORT_NUMBER_PATTERN), text)
        .when(text.rlike(_NUMBER_PATTERN), other)
        .try_cast(PRICE)
    )


def parse_time(text: Column) -> Column:
    """A zoneless ISO time cut to milliseconds; null if it is written otherwise or doesn't exist."""
    to_milliseconds = F.substring(text, 1, _MILLIS_TIMESTAMP_LENGTH)
    return F.when(text.rlike(_TIMESTAMP_NTZ_PATTERN), to_milliseconds.try_cast(TIME))


def to_payload(fields: list[str]) -> Column:
    """The named columns as one JSON object, nulls included."""
    options = {"timestampNTZFormat": _TIME_FORMAT, "ignoreNullFields": "false"}
    return F.to_json(F.struct(*fields), options)
