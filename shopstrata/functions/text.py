"""Text normalisation and word tokenization."""

from shopstrata.functions.sql import literal

# Accented letters in Portuguese place names and their unaccented equivalents.
ACCENTED_LETTERS = "áéíóúãõâêîôûç"
PLAIN_LETTERS = "aeiouaoaeiouc"


def fold_accents(
    text: str, accented: str = ACCENTED_LETTERS, unaccented: str = PLAIN_LETTERS
) -> str:
    """Strip accents from the given letters in both cases. Other accented letters are unchanged."""
    source = literal(accented + accented.upper())
    target = literal(unaccented + unaccented.upper())
    return f"translate({text}, {source}, {target})"


def normalize_text(text: str) -> str:
    """Fold accents, trim spaces (not tabs) and lowercase: ' São Paulo' becomes 'sao paulo'."""
    return f"lower(trim({fold_accents(text)}))"


def words(text: str, min_length: int = 1) -> str:
    """Tokenize text into an array of normalised words (maximal runs of Unicode letters)."""
    return (
        rf"regexp_extract_all({normalize_text(text)}, r'\p{{L}}{{{min_length},}}+', 0)"
    )


def word_bigrams(word_array: str) -> str:
    """Build bigrams from adjacent words, so that 'nao presta' can count as one term."""
    next_words = f"slice({word_array}, 2, size({word_array}))"
    return f"transform({next_words}, (word, i) -> concat({word_array}[i], ' ', word))"
