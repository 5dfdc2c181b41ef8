"""The wire format of the GPS topic: one UTF-8 JSON object per ping."""

from pyspark.sql import Column, functions as F, types as T

from pinglake.functions.util import as_col
from pinglake.schemas import PING, PING_FIELDS

# Parser options: field names match case-sensitively, unknown fields are
# ignored, a wrongly typed field becomes null while the others are kept, and
# text that is not one JSON object gives a struct of nulls.  NaN and Infinity
# are accepted as bare tokens, as trackers send them; single-quoted text is
# not JSON and is not accepted.
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}


# Text and double fields are read with their JSON types, so that a quoted number, a
# numeric id and the like can be told from what the field should hold.
_TYPED = {T.StringType(): "variant", T.DoubleType(): "variant"}
_RAW = "array<struct<" + ",".join(f"{f.name}:{_TYPED.get(f.dataType, f.dataType.simpleString())}" for f in PING.fields) + ">>"


# Infinities as Spark's reader takes them but neither JSON nor the trackers write them.
_STRING_VALUE = r'"(?:[^"\\]++|\\.)*+"'
_FOREIGN_INFINITIES = ("+I", "-INF")


def _foreign_numbers(text: Column) -> Column:
    """Whether ``+INF``, ``-INF`` or ``+Infinity`` stands outside the text's strings."""
    def found(t: Column) -> Column:
        return F.contains(t, F.lit(_FOREIGN_INFINITIES[0])) | F.contains(t, F.lit(_FOREIGN_INFINITIES[1]))

    return found(text) & found(F.regexp_replace(text, _STRING_VALUE, ""))


def _typed(value: Column, field: T.StructField, text: Column) -> Column:
    """A decoded field if its JSON type fits the declared one, else null."""
    kind = field.dataType
    if kind not in _TYPED:
        return value
    own = F.schema_of_variant(value)
    if kind == T.StringType():
        return F.when(own == "STRING", F.try_variant_get(value, "$", "string"))
    number = F.when(~own.isin("STRING", "BOOLEAN"), F.try_variant_get(value, "$", "double"))
    # Variants drop the sign of a decimal zero; the message still has it.
    plain = F.regexp_replace(text, r":\s*(?:NaN|-?Infinity)", ":null")
    signed = F.get_json_object(plain, f"$.{field.name}").try_cast("double")
    return F.when(number == 0, F.coalesce(signed, number)).otherwise(number)


def _whole_ping(parsed: Column) -> Column:
    """The ping of a message that holds one JSON object and nothing else."""
    items = parsed["items"]
    last = F.try_variant_get(F.get(items, F.lit(1))["vehicle_id"], "$", "string")
    ping = F.get(items, F.lit(0))
    fields = F.struct(*[_typed(ping[f.name], f, parsed["text"]).alias(f.name) for f in PING.fields])
    return F.when((F.size(items) == 2) & (last == parsed["mark"]), fields)


# An object of plain values whose ping fields all hold what they should.  Zeros are left out, as
# are escapes, bare NaN and nested values: such messages need the typed reader.
# A group holds each ping field, text after its opening quote, and one more the object's end.
_SPACE = r"[ \t\n\r]*+"
_PLAIN_TEXT = r'"[^"\\\x00-\x1F]*+"'
_PLAIN_NUMBER = r"-?(?=[0.]*+[1-9])(?:0|[1-9][0-9]{0,16}+)(?:\.[0-9]{1,17}+)?+(?:[eE][-+]?[0-9]{1,2}+)?+"
_PLAIN_VALUES = {T.StringType(): f'({_PLAIN_TEXT[:-1]})"', T.DoubleType(): f"({_PLAIN_NUMBER})", T.IntegerType(): "(-?(?:0|[1-9][0-9]{0,8}+))"}
_OWN_FIELDS = [f'"{f.name}"{_SPACE}:{_SPACE}{_PLAIN_VALUES[f.dataType]}' for f in PING.fields]
_OTHER_FIELD = f'(?!"(?:{"|".join(PING_FIELDS)})"){_PLAIN_TEXT}{_SPACE}:{_SPACE}(?:{_PLAIN_TEXT}|{_PLAIN_NUMBER})'
# A field follows the opening brace, which only the first can, or a comma.
_PLAIN_FIELD = rf"(?:,|\A{_SPACE}\{{){_SPACE}(?:{'|'.join([*_OWN_FIELDS, _OTHER_FIELD])}){_SPACE}"
_PLAIN_PING = rf"\A(?!,)(?:{_PLAIN_FIELD})++(\}}){_SPACE}\z"
_BREAK = "\x01"  # plain text has no control characters
_IN_ORDER = _BREAK.join(f"${n + 1}" for n in range(len(PING_FIELDS) + 1))


def decode_ping_value(value: Column | str, fields: Column | str | None = None) -> Column:
    """Message bytes to a ``PING`` struct.

    A wrongly typed field is null: ``vehicle_id`` must be a JSON string, speed an
    integral number in 32-bit range, doubles any number or a bare ``NaN``, ``Infinity``
    or ``-Infinity``.  The whole struct is null for a tombstone, and for bytes that are not
    valid UTF-8 or not exactly one JSON object.

    Most messages are plain: one regular expression checks them and finds their fields.  The
    others go through the typed reader, which gives the same but takes many times longer.
    ``fields`` is a column that already holds ``plain_fields(value)``; Spark then compiles
    what reads them, which it cannot do within one expression.
    """
    text = as_col(value).cast("string")
    plain = _decode_plain(text) if fields is None else _plain_ping(as_col(fields))
    return F.when(F.is_valid_utf8(text), F.coalesce(plain, _decode_typed(text)))


def plain_fields(value: Column | str) -> Column:
    """The texts of a plain message's ping fields, and last its closing brace, which is empty for any other message."""
    # Any other text matches as a whole, without the group of the object's end.
    return F.split(F.regexp_replace(as_col(value).cast("string"), rf"{_PLAIN_PING}|\A(?s:.*+)\z", _IN_ORDER), _BREAK)


def _plain_ping(found: Column) -> Column:
    """The ping whose ``plain_fields`` were found; null if the message is not plain."""
    # A field that the message lacks is empty.
    values = [F.when(found[n] != "", F.substring(found[n], 2, (1 << 31) - 1) if f.dataType == T.StringType() else found[n].try_cast(f.dataType)) for n, f in enumerate(PING.fields)]
    return F.when(found[len(values)] != "", F.struct(*[v.alias(n) for v, n in zip(values, PING_FIELDS)]))


def _decode_plain(text: Column) -> Column:
    """The ping of a plain message; null for any other."""
    return F.get(F.transform(F.array(plain_fields(text)), _plain_ping), F.lit(0))


def _decode_typed(text: Column) -> Column:
    """The ping of any valid text, each field checked by its JSON type.

    Spark's reader ignores what follows a JSON value, so the message is parsed as the
    first element of an array that ends in a mark of its own: only a message that is
    one value leaves the mark in second place.
    """
    mark = F.hex(F.xxhash64(text))
    array = F.concat(F.lit("["), text, F.lit(',{"vehicle_id":"'), mark, F.lit('"}]'))
    parsed = F.struct(F.from_json(array, _RAW, _PARSE_OPTIONS).alias("items"), mark.alias("mark"), text.alias("text"))
    # Bound to a lambda's variable, the parser's result is computed once for all fields.
    return F.when(~_foreign_numbers(text), F.get(F.transform(F.array(parsed), _whole_ping), F.lit(0)))


# Spark's JSON writer quotes NaN and the infinities; trackers send them as bare
# tokens, which JSON readers that accept them read as numbers.  Only values of
# the double fields are unquoted (a quote inside a string value is escaped, so
# text never matches).
_QUOTED_SPECIAL_DOUBLE = r'("(?:latitude|longitude|timestamp)":)"(NaN|Infinity|-Infinity)"'


def encode_ping_value(*fields: Column | str) -> Column:
    """The five ping fields (by default the columns of those names) as message bytes.

    Null fields are left out of the object.  Doubles are written in Java's
    round-trip form, NaN and infinities as bare tokens, so
    ``decode_ping_value(encode_ping_value())`` restores each field.
    """
    cols = [as_col(f) for f in fields] if fields else [F.col(n) for n in PING_FIELDS]
    text = F.to_json(F.struct(*cols))
    return F.regexp_replace(text, _QUOTED_SPECIAL_DOUBLE, "$1$2").cast("binary")
