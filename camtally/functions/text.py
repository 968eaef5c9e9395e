"""Column expressions for text normalization and JSON parsing."""

import unicodedata
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from camtally.arguments import ColumnOrName
from camtally.model import build_schema

SEPARATORS = " -_"

_ACCENTED_LATIN = range(0x00C0, 0x0250)
_FULL_WIDTH_ASCII = range(0xFF01, 0xFF5F)

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
# Maps Spark type names to JSON types. Any type not listed is numeric.
_JSON_TYPES = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "object",
}


def normalize_key(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters and remove spaces, hyphens and underscores."""
    return F.translate(text, ascii_uppercase + SEPARATORS, ascii_lowercase)


def normalize_words(text: ColumnOrName) -> Column:
    """Split text into lowercase words, stripping accents and normalizing full-width characters."""
    chars = [chr(code) for code in (*_ACCENTED_LATIN, *_FULL_WIDTH_ASCII)]
    char_map = {char: _strip_diacritics(char) for char in chars}
    char_map = {
        char: base for char, base in char_map.items() if len(base) == 1 and base != char
    }
    normalized = F.lower(
        F.translate(text, "".join(char_map), "".join(char_map.values()))
    )
    normalized = F.regexp_replace(normalized, r"(?<=\p{IsLatin})\p{Mn}+", "")
    return F.array_remove(F.split(normalized, r"[\s\p{Z}_-]+"), "")


def parse_json_object(text: ColumnOrName, schema: StructType | MapType) -> Column:
    """Parse text with ``schema``, returning null unless it is exactly one well-formed JSON object.

    Also returns null if a field does not match its declared type. String and variant fields accept
    any value. The first field of the schema must accept an integer.

    Spark's parser ignores trailing content after the first value. To detect it, the text is parsed
    inside an array and must be the only element between two sentinels that contain its hash.
    """
    sentinel_field = schema.names[0] if isinstance(schema, StructType) else "seal"
    digest = F.xxhash64(text)
    sentinel = F.concat(
        F.lit(f'{{"{sentinel_field}":'), digest.cast("string"), F.lit("}")
    )
    wrapped = F.concat(
        F.lit('{"parts":['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    wrapper_schema = build_schema({"parts": ArrayType(schema), "fault": StringType()})

    def unwrap(parsed: Column) -> Column:
        head, value, tail = (F.get(parsed["parts"], index) for index in range(3))
        head_ok, tail_ok = (
            part[sentinel_field].try_cast("long") == digest for part in (head, tail)
        )
        return F.when(parsed["fault"].isNull() & head_ok & tail_ok, value)

    # Binding the result to a lambda argument makes Spark parse once instead of once per reference.
    return F.transform(
        F.array(F.from_json(wrapped, wrapper_schema, _STRICT_JSON)), unwrap
    )[0]


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: null, boolean, number, string, array or object."""
    spark_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    type_map = F.create_map(
        *(F.lit(name) for pair in _JSON_TYPES.items() for name in pair)
    )
    return F.coalesce(F.try_element_at(type_map, spark_type), F.lit("number"))


def _strip_diacritics(letter: str) -> str:
    decomposed = unicodedata.normalize("NFKD", letter)
    return "".join(char for char in decomposed if not unicodedata.combining(char))
