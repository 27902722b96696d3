"""Column expressions for text normalisation and tokenization."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of ASCII letters, digits and non-ASCII characters.
WORD_CHARACTERS = r"A-Za-z0-9\x80-\x{10FFFF}"
_LOWERCASE_WORD_PATTERN = r"[a-z0-9\x80-\x{10FFFF}]+"


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(name, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase only the letters A-Z, using ``lower`` as a fast path for all-ASCII text."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def tokenize(name: str = "text") -> Column:
    """Split text into words, lowercasing A-Z. Null text returns an empty array."""
    return F.regexp_extract_all(
        lower_ascii(text_or_empty(name)), F.lit(_LOWERCASE_WORD_PATTERN), 0
    )


def has_letter(name: str = "text") -> Column:
    return text_or_empty(name).rlike(r"\p{L}")


def document_key() -> Column:
    """Build a compact, non-null document key from the hashes of ``doc_id`` and ``text``."""
    return F.struct(
        F.xxhash64("doc_id").alias("id_hash"), F.xxhash64("text").alias("text_hash")
    )
