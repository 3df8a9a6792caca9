"""JSON helpers for landed API responses.

A body is parsed once into a VARIANT, whose parts are VARIANTs too. They keep the
JSON type of every field: that tells an absent key from an explicit null and a
string from a number, which the load rules depend on.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def json_object(body: Column | str) -> Column:
    """A body that is one JSON object, and nothing else but white space, as a VARIANT; null
    for any other body.

    The parser ignores what follows a complete value. So the body is read as the first of two
    elements of an array, the second being a hash of the body. Whatever follows the object, even
    text that closes the array early, comes before that hash or spoils the array."""
    body = F.col(body) if isinstance(body, str) else body
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit("\n,"), F.xxhash64(body), F.lit("]")))
    single = F.try_variant_get(pair, "$[1]", "bigint") == F.xxhash64(body)
    return F.when(single & body.rlike(r"^[ \t\r\n]*\{"), F.try_variant_get(pair, "$[0]", "variant"))


def array_field(v: Column, key: str) -> Column:
    """The elements of an array field as VARIANTs; null if the field holds no array."""
    return F.try_variant_get(v, _path(key), "array<variant>")


def keep_last_of_repeated_keys(spark: SparkSession) -> None:
    """Let ``json_object`` take the last value of a key that an object repeats, as JSON
    readers do, in this session; by default Spark refuses the object."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _path(key: str) -> str:
    return f"$.{key}" if key.replace("_", "").isalnum() else f"$['{key}']"


def field(v: Column, key: str) -> Column:
    """The field as a VARIANT: SQL null when absent, a variant null when JSON null."""
    return F.try_variant_get(v, _path(key), "variant")


def present(v: Column, key: str) -> Column:
    return field(v, key).isNotNull()


def null_or_absent(v: Column, key: str) -> Column:
    f = field(v, key)
    return f.isNull() | F.is_variant_null(f)


def json_type(v: Column, key: str) -> Column:
    """The JSON type of a field as Spark names it: BIGINT, DECIMAL(p,s), DOUBLE,
    STRING, BOOLEAN, ARRAY<...>, OBJECT<...>, or VOID for null; SQL null when absent."""
    return F.schema_of_variant(field(v, key))


def is_integer(v: Column, key: str) -> Column:
    return json_type(v, key).isin(*INTEGER_TYPES)


def is_number(v: Column, key: str) -> Column:
    t = json_type(v, key)
    return t.isin(*INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def is_string(v: Column, key: str) -> Column:
    return json_type(v, key) == "STRING"


def text(v: Column, key: str) -> Column:
    """The field as text (a string as is, other scalars as their JSON text); null when absent or null."""
    return F.try_variant_get(v, _path(key), "string")


def as_long(v: Column, key: str) -> Column:
    return F.when(is_integer(v, key), F.try_variant_get(v, _path(key), "bigint"))


def as_double(v: Column, key: str) -> Column:
    return F.when(is_number(v, key), F.try_variant_get(v, _path(key), "double"))


def as_boolean(v: Column, key: str) -> Column:
    return F.when(json_type(v, key) == "BOOLEAN", F.try_variant_get(v, _path(key), "boolean"))


def string_array(v: Column, key: str) -> Column:
    """The field as array<string> when it is an array holding only strings, else null."""
    t = json_type(v, key)
    arr = F.try_variant_get(v, _path(key), "array<string>")
    only_strings = F.forall(arr, lambda x: x.isNotNull())
    return F.when(t.isin("ARRAY<STRING>", "ARRAY<VOID>") & only_strings, arr)


def truthy(v: Column, key: str) -> Column:
    """Whether a field is set in the sense of a truth test: present and not null,
    zero, false or empty text."""
    t = json_type(v, key)
    s = text(v, key)
    zero = is_number(v, key) & (F.try_variant_get(v, _path(key), "double") == 0)
    return (present(v, key) & (t != "VOID") & ~zero
            & ~((t == "STRING") & (s == "")) & ~((t == "BOOLEAN") & (s == "false")))


def decode(v: Column, schema: T.StructType) -> dict[str, Column]:
    """Every field of a declared record schema, read from the record VARIANT with
    its declared type: a value of another JSON type, an absent key and a JSON null
    all give null. Text fields keep the text of any scalar."""
    out = {}
    for f in schema.fields:
        if isinstance(f.dataType, T.StringType):
            out[f.name] = text(v, f.name)
        elif isinstance(f.dataType, T.LongType):
            out[f.name] = as_long(v, f.name)
        elif isinstance(f.dataType, T.DoubleType):
            out[f.name] = as_double(v, f.name)
        elif isinstance(f.dataType, T.BooleanType):
            out[f.name] = as_boolean(v, f.name)
        elif isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.StringType):
            out[f.name] = string_array(v, f.name)
        else:
            raise TypeError(f"unsupported field type {f.dataType} for {f.name}")
    return out
