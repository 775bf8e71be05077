"""JSON Lines record checks and field extraction as Spark column expressions.

A raw extract line is a record when it is not blank. It is a *valid* record
when its text is exactly one JSON object, white space aside; a truncated
object, a bare word, a lone bracket, a top-level array or any text after the
object make it corrupt.

Spark's JSON parsers (``try_parse_json``, ``from_json``) stop after the first
complete value and ignore what follows, so validity adds a structural check
that the object ends where the text ends:

1. ``try_parse_json`` accepts the leading value;
2. the first non-white-space character is ``{``;
3. with string literals blanked out, the last non-white-space character is
   ``}``; and
4. among the remaining brackets and braces the nesting depth returns to zero
   exactly once, at the very end.

Everything is a native expression; the bracket walk in step 4 runs over a few
characters per line. Spark's variant parser rejects objects with repeated keys,
at any depth. A line it rejects is read by the strict ``from_json`` parser, and if
that accepts it, the earlier of repeated keys are taken out
(:func:`without_repeats`). The variant also rewrites numbers, so the few lines with
a number in a named field are split into their top-level keys and values as
written (:func:`written_values`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON white space (RFC 8259): space, tab, line feed, carriage return.
_JSON_WS = r"[ \t\n\r]"

# A JSON string literal, written with possessive quantifiers so that long
# texts do not exhaust the regex engine's stack.
_STRING_LITERAL = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'

# The application fields a scan extracts, in output order.
RECORD_FIELDS = (
    "APPLICATIONREF",
    "CASEOFFICER",
    "AGENT",
    "CASETEXT",
    "PUBLICCONSULTATIONSTARTDATE",
    "PUBLICCONSULTATIONENDDATE",
)

RECORD_ID_FIELD = "RECORDID"

# All text fields of an application.
APPLICATION_FIELDS = (*RECORD_FIELDS, "RECEIVEDDATE", "APPLICATIONTYPE", "STATUS", "DECISION", "WARD")


# One of those fields with a value that is neither a string nor null.
_OTHER_VALUE = r'"(?:' + "|".join(APPLICATION_FIELDS) + r')"[ \t\n\r]*:[ \t\n\r]*[^" \t\n\rn]'

# A fraction without exponent, and the digits of an integer beyond 64 bits.
_FRACTION = r"\.[0-9]+(?![0-9eE])"
_MAX_LONG = str(2**63 - 1)
_LONG = "|".join(f"{_MAX_LONG[:i]}[0-{int(d) - 1}][0-9]{{{18 - i}}}" for i, d in enumerate(_MAX_LONG) if d != "0")
_BEYOND_LONG = (
    rf"(?<![0-9.])(?!(?:{_LONG}|{_MAX_LONG}|(?<=-){2**63})(?![0-9]))[0-9]{{19,37}}(?![0-9.eE])"
)

# String literals, single marks of structure, and whatever lies between them.
_TOKEN = _STRING_LITERAL + r'|[{}\[\],:]|[^"{}\[\],:]+'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _members(tokens: Column) -> Column:
    """Every key of a valid JSON object, nested ones included, in order of place.

    An array of (owner, key, at, value): the place of the opening brace of the
    object that holds it, the decoded key, its place, and where its value starts.
    One pass over the tokens keeps the stack of open brackets and the last string.
    """
    found = "array<struct<owner:int,key:string,at:int,value:int>>"
    start = F.struct(
        F.lit(0).alias("at"), F.array().cast("array<int>").alias("open"),
        F.lit("").alias("text"), F.lit(0).alias("text_at"), F.array().cast(found).alias("keys"),
    )

    def step(state: Column, token: Column) -> Column:
        at, is_text = state["at"] + 1, token.startswith('"')
        open_ = state["open"]
        # Outside strings, a colon stands only between a key and its value.
        key = F.struct(
            F.get(open_, F.lit(0)).alias("owner"), state["text"].alias("key"),
            state["text_at"].alias("at"), (at + 1).alias("value"),
        )
        return F.struct(
            at.alias("at"),
            F.when(token.isin("{", "["), F.concat(F.array(at), open_))
            .when(token.isin("}", "]"), F.slice(open_, 2, F.greatest(F.size(open_) - 1, F.lit(0)))).otherwise(open_).alias("open"),
            F.when(is_text, token).otherwise(state["text"]).alias("text"),
            F.when(is_text, at).otherwise(state["text_at"]).alias("text_at"),
            F.when(token == ":", F.concat(state["keys"], F.array(key).cast(found))).otherwise(state["keys"]).alias("keys"),
        )

    keys = F.aggregate(tokens, start, step, lambda state: state["keys"])
    return F.transform(keys, lambda k: k.withField("key", F.try_variant_get(F.try_parse_json(k["key"]), "$", "string")))


def _tokens(line: Column | str) -> Column:
    return F.regexp_extract_all(_col(line), F.lit(_TOKEN), F.lit(0))


def _later(members: Column, member: Column) -> Column:
    """The keys that follow ``member`` in its own object."""
    return F.filter(members, lambda m: (m["owner"] == member["owner"]) & (m["at"] > member["at"]))


def _repeated(members: Column, member: Column) -> Column:
    return F.exists(_later(members, member), lambda m: m["key"] == member["key"])


def written_values(line: Column | str) -> Column:
    """The top-level keys of a JSON object with their values exactly as written.

    An array of (key, value), the key decoded and the value as JSON text, where
    the last of repeated keys counts.
    """
    tokens = _tokens(line)

    def values(members: Column) -> Column:
        top = F.filter(members, lambda m: m["owner"] == F.get(members, F.lit(0))["owner"])
        last = F.filter(top, lambda m: ~_repeated(top, m))

        def value(m: Column) -> Column:
            stop = F.coalesce(F.get(_later(top, m), F.lit(0))["at"], F.size(tokens) + 1)
            text = F.array_join(F.slice(tokens, m["value"], stop - m["value"]), "")
            return F.trim(F.regexp_replace(text, r"[,}][ \t\n\r]*\z", ""), F.lit(" \t\n\r"))

        return F.transform(last, lambda m: F.struct(m["key"].alias("key"), value(m).alias("value")))

    return F.get(F.transform(F.array(_members(tokens)), values), F.lit(0))


def without_repeats(line: Column | str) -> Column:
    """A valid JSON object without the members whose key comes again later in the same object."""
    tokens = _tokens(line)

    def kept(members: Column) -> Column:
        repeated = F.filter(members, lambda m: _repeated(members, m))
        # A dropped member reaches up to the next key of its object.
        spans = F.transform(repeated, lambda m: F.struct(m["at"].alias("start"), F.get(_later(members, m), F.lit(0))["at"].alias("stop")))
        return F.filter(tokens, lambda _, i: ~F.exists(spans, lambda s: (i + 1 >= s["start"]) & (i + 1 < s["stop"])))

    return F.array_join(F.get(F.transform(F.array(_members(tokens)), kept), F.lit(0)), "")


def rejected_object(line: Column | str, parsed: Column) -> Column:
    """The text of an object that the variant parser rejects only for its repeated keys, made readable for it.

    Null for every other line. Malformed text fails the strict parser.
    """
    text = _col(line)
    options = {"columnNameOfCorruptRecord": "_bad", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    strict = F.from_json(text, "_none string, _bad string", options)["_bad"].isNull()
    return F.when(parsed.isNull() & text.rlike(r"\A" + _JSON_WS + r"*\{") & strict, without_repeats(text))


def rare_values(line: Column | str) -> Column:
    """:func:`written_values` of objects in which a named field is a number, a boolean, an object or an array, else null."""
    text = _col(line)
    return F.when(text.rlike(_OTHER_VALUE), written_values(text))


def typed_variant(line: Column | str) -> Column:
    """The line parsed so that the merged shape of many lines tells number types apart.

    A variant keeps ``2.0`` as the decimal 2, and merging takes any 64-bit integer
    for one of 20 digits. So fractions are parsed as doubles, and integers beyond
    64 bits get one more digit, which the reader of the shape takes off again.
    Null for lines without such numbers, whose plain variant serves as well.
    """
    text = _col(line)

    def extend(c: Column, number: str, suffix: str) -> Column:
        outside = rf'\G((?:{_STRING_LITERAL}|(?!{number})[^"])*+{number})'
        return F.regexp_replace(c, outside, f"$1{suffix}")

    ambiguous = text.rlike(r"\.[0-9]*0(?![0-9])|[0-9]{19}")
    return F.when(ambiguous, F.try_parse_json(extend(extend(text, _FRACTION, "e0"), _BEYOND_LONG, "0")))


def parse_variant(line: Column | str) -> Column:
    """The line parsed as a variant, or null when its leading value is not JSON."""
    return F.try_parse_json(_col(line))


def mask_strings(line: Column | str) -> Column:
    """The text with every JSON string literal replaced by ``""``."""
    return F.regexp_replace(_col(line), _STRING_LITERAL, '""')


def _closes_once_at_end(masked: Column) -> Column:
    """True when the brackets and braces of ``masked`` form one group closing at the end.

    One pass over the bracket characters with an integer state: 0 before the
    first bracket, depth + 1 while the first group is open, 1 once it has
    closed, -1 (final) for a bracket after the close or a stray closer.
    """
    brackets = F.split(F.regexp_replace(masked, r"[^{}\[\]]", ""), "")

    def step(state: Column, ch: Column) -> Column:
        opens = ch.isin("{", "[")
        return (
            F.when(state < 0, state)
            .when(state == 1, F.lit(-1))
            .when(state == 0, F.when(opens, F.lit(2)).otherwise(F.lit(-1)))
            .otherwise(state + F.when(opens, 1).otherwise(-1))
        )

    return F.aggregate(brackets, F.lit(0), step) == 1


def is_json_object(line: Column | str, parsed: Column | None = None, masked: Column | None = None) -> Column:
    """True when the text is exactly one JSON object, white space aside.

    ``parsed`` and ``masked`` may pass already computed :func:`parse_variant`
    and :func:`mask_strings` columns of the line. The bracket walk runs last,
    only for lines that passed the cheaper tests.
    """
    text = _col(line)
    v = parse_variant(text) if parsed is None else parsed
    m = mask_strings(text) if masked is None else masked
    return F.coalesce(
        v.isNotNull()
        & text.rlike(r"\A" + _JSON_WS + r"*\{")
        & m.rlike(r"\}" + _JSON_WS + r"*\z")
        & _closes_once_at_end(m),
        F.lit(False),
    )


def field_text(parsed: Column, name: str, values: Column) -> Column:
    """Top-level key ``name`` as text: strings decoded, other values as written.

    ``values`` is the line's :func:`rare_values` column. Absent keys and JSON
    nulls give null. Keys are case-sensitive.
    """
    text = F.try_variant_get(parsed, f"$.{name}", "string")
    written = F.filter(values, lambda p: (p["key"] == name) & ~p["value"].startswith('"'))
    return F.when(text.isNotNull(), F.coalesce(F.get(written, F.lit(0))["value"], text))


def field_long(parsed: Column, name: str) -> Column:
    """Top-level key ``name`` when it is a JSON integer that fits 64 bits, else null."""
    value = F.try_variant_get(parsed, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "bigint"))
