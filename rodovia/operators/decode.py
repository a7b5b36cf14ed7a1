"""Decoding of staged API answers into rows, entirely with JVM-side JSON functions.

A ticket answer is usable when its HTTP status is 200 and its body is a JSON array; each
object in it becomes one row tagged with its 1-based position ``pos``. Fields are matched by
exact name against a declared schema (never inferred): strings stay verbatim, while numbers,
objects and arrays keep their JSON text.

Spark's parser would turn a number sent as ``2.50`` into 2.5. So numbers are put in quotes before parsing, with a
private-use character in front that no answer holds, and lose both again in the decoded text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rodovia.schemas import OFFER_FIELDS, OFFER_SCHEMA, TICKET_TEXT_SCHEMA

# Call outcomes of the ticket API, as used by monitoring and the rejects table.
OUTCOME_TRANSPORT = "transport_error"
OUTCOME_THROTTLED = "throttled"
OUTCOME_SERVER = "server_error"
OUTCOME_BAD_BODY = "bad_body"
OUTCOME_EMPTY = "empty"
OUTCOME_OK = "ok"


# What other parsers would not take as JSON isn't JSON here either.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


NUMBER_MARK = "\ue000"
#: What lies between the last number and the next (strings are skipped whole), then a number that ends where JSON lets it.
NEXT_NUMBER = (r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
               r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=[ \t\r\n]*+[,}\]])")


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` applied to ``value``, which is computed once however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def quote_numbers(body: Column) -> Column:
    """JSON text in which every number is a marked string. Text that isn't JSON doesn't become so."""
    return F.regexp_replace(body, F.lit(NEXT_NUMBER), F.lit(f'$1"{NUMBER_MARK}$2"'))


def as_sent(text: Column) -> Column:
    """A decoded field with its numbers as they were sent, those inside objects and arrays too."""
    return (F.when(text.startswith(NUMBER_MARK), F.substr(text, F.lit(2)))
            .when(text.contains(NUMBER_MARK), F.regexp_replace(text, f'"{NUMBER_MARK}([^"]*)"', "$1")).otherwise(text))


def json_records(body: Column, element: T.DataType) -> Column:
    """The array of objects that ``body`` holds, each read as ``element``; null for anything else.

    The parser stops at the end of the first value. So the body is read as the first of two items: text
    after its closing bracket, or a second value, then breaks the outer array or changes its length."""
    outer = F.from_json(F.concat(F.lit("["), body, F.lit(",[]]")), T.ArrayType(T.ArrayType(element)), STRICT_JSON)
    return _once(outer, lambda o: F.when(F.size(o) == 2, o[0]))


def records_in(body: Column) -> Column:
    """How many elements the array of objects in ``body`` has; null if it is none."""
    records = json_records(body, T.StructType([T.StructField("any", T.StringType())]))
    return _once(records, lambda r: F.when(r.isNotNull(), F.size(r)))


def call_outcome(status: Column, body: Column) -> Column:
    """Classify one API call for monitoring."""
    return (
        F.when(status.isNull(), F.lit(OUTCOME_TRANSPORT))
        .when(status == 429, F.lit(OUTCOME_THROTTLED))
        .when(status != 200, F.lit(OUTCOME_SERVER))
        .otherwise(_once(records_in(body), lambda n: F.when(n.isNull(), F.lit(OUTCOME_BAD_BODY))
                         .when(n == 0, F.lit(OUTCOME_EMPTY)).otherwise(F.lit(OUTCOME_OK))))
    )


def reject_reason(status: Column, body: Column) -> Column:
    """Why a call gave no usable answer: 'transport', 'status' or 'body'; null when usable."""
    return (
        F.when(status.isNull(), F.lit("transport"))
        .when(status != 200, F.lit("status"))
        .when(records_in(body).isNull(), F.lit("body"))
    )


def explode_records(df: DataFrame, body: str, element_schema: T.StructType, keep: list[str]) -> DataFrame:
    """One row per array element of ``body``, the text fields of ``element_schema`` as sent; ``pos`` is 1-based.

    Bodies that are not a JSON array of objects yield no rows."""
    records = json_records(quote_numbers(F.col(body)), element_schema)
    exploded = df.select(*keep, F.posexplode(records).alias("__pos", "__rec"))
    return exploded.where(F.col("__rec").isNotNull()).select(
        *keep,
        (F.col("__pos") + 1).cast("bigint").alias("pos"),
        *[as_sent(F.col("__rec").getField(f.name)).alias(f.name) for f in element_schema.fields],
    )


def decode_ticket_answers(responses: DataFrame, keep: list[str]) -> DataFrame:
    """Tickets of every usable answer, all 34 fields as text, ids not yet cleaned."""
    usable = responses.where(F.col("http_status") == 200)
    return explode_records(usable, "body", TICKET_TEXT_SCHEMA, keep)


def _typed(value: Column, field: T.StructField) -> Column:
    """``value`` as the field's type. A whole number may be sent as 42.0; any other text fails the job."""
    if isinstance(field.dataType, T.StringType):
        return value
    if isinstance(field.dataType, T.DoubleType):
        number = value.try_cast("double")
    else:
        exact = value.try_cast("decimal(38,10)")
        number = F.when(exact == F.floor(exact), exact).try_cast(field.dataType)
    failure = F.raise_error(F.concat(F.lit(f"offer field {field.name} is not a number of its type: "), value))
    return F.when(value.isNotNull() & number.isNull(), failure.cast(field.dataType)).otherwise(number)


def decode_offer_answers(responses: DataFrame, keep: list[str]) -> DataFrame:
    """Offers of every answer, typed. The job fails when an answer is not a JSON array of objects, when
    an object lacks one of the 21 fields and when a number isn't one. A null answer has no offers.

    Each body is parsed once, into one map per element: the map's keys are checked against the
    21 names (``from_json`` into a struct would fill a missing field with null silently), and the
    typed fields are cast from the values' JSON text (strings verbatim, numbers as sent)."""
    records = json_records(quote_numbers(F.col("body")), T.MapType(T.StringType(), T.StringType()))
    names = F.array(*[F.lit(n) for n in OFFER_FIELDS])

    def failure(what: str) -> Column:
        where = F.coalesce(F.col("fetch_id").cast("string"), F.lit("none"))
        return F.raise_error(F.concat(F.lit(f"offer answer {what}, fetch_id="), where)).cast("array<map<string,string>>")

    def checked(maps: Column) -> Column:
        complete = F.forall(maps, lambda m: m.isNotNull() & (F.size(F.array_except(names, F.map_keys(m))) == 0))
        return (F.when(F.col("body").isNull(), F.lit(None))
                .when(maps.isNull(), failure("is not a JSON array of objects"))
                .when(~complete, failure("lacks one of the 21 offer fields"))
                .otherwise(maps))

    exploded = responses.select(*keep, _once(records, checked).alias("__maps")).select(*keep, F.posexplode("__maps").alias("__pos", "__m"))
    return exploded.select(*keep, (F.col("__pos") + 1).cast("bigint").alias("pos"),
                           *[_typed(as_sent(F.col("__m").getItem(f.name)), f).alias(f.name) for f in OFFER_SCHEMA.fields])
