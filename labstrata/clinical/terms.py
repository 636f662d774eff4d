"""Map free-text results to a small set of standard categories."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    btrim,
    coalesce,
    col,
    count,
    count_distinct,
    get,
    inline,
    left,
    length,
    levenshtein,
    lit,
    map_from_arrays,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    trim,
    try_element_at,
    when,
)

from labstrata.functions.numbers import NUMBER_PATTERN
from labstrata.functions.text import fold_accents, is_full_match

# Known result terms by category, in lower case and without accents or punctuation.
LEXICON = {
    "positive": (
        "detectado",
        "detectada",
        "detectados",
        "detectadas",
        "detectavel",
        "positivo",
        "positiva",
        "reagente",
        "reativo",
        "reativa",
        "presente",
        "presentes",
        "presenca",
        "tracos",
        "raras",
        "raros",
        "moderadas",
        "numerosas",
        "numerosos",
    ),
    "negative": (
        "negativo",
        "negativa",
        "indetectavel",
        "ausente",
        "ausentes",
        "ausencia",
    ),
    "inconclusive": (
        "inconclusivo",
        "indeterminado",
        "duvidoso",
        "contaminacao provavel",
    ),
    "not_done": (
        "nao realizado",
        "nao realizada",
        "cancelado",
        "nova coleta",
        "repetir amostra",
        "material insuficiente",
        "amostra insuficiente",
        "amostra inadequada",
        "amostra hemolisada",
        "amostra coagulada",
    ),
    "specimen": (
        "swab nasal",
        "swab naso oral",
        "saliva",
        "lavado bronquico",
        "sangue",
        "urina",
    ),
    "appearance": (
        "limpido",
        "semi turvo",
        "turvo",
        "amarelo claro",
        "amarelo ouro",
        "ambar",
        "avermelhada",
    ),
}

# Patterns for symbolic and numeric results, matched in this order before punctuation is removed.
NOTATIONS = {
    "positive": r"\++|[1-4] ?\+|titulo 1[/:][0-9]+",
    "negative": r"-",
    "not_done": r"-{2,}|\*+|n/[ad]",
    "see_note": r"(?:vide|ver) .*",
    "malformed_number": r"nan|-?infinity|[-+<>=., ]*\p{Nd}[-+.,\p{Nd}de ]*",
}

# Test outcome categories. In a phrase, these take precedence over specimen and appearance.
OUTCOMES = ("positive", "negative", "inconclusive", "not_done")

NEGATIONS = "nao|sem|nem|nunca|nenhum|nenhuma|n"
NEGATING_PREFIXES = "nao|n|in|ir|a|ar"
AUXILIARIES = "foi|foram|sendo|ser|pode|esta"

# Shorter words are too likely to be one edit away from a term in another category.
MIN_LENGTH_FOR_TYPO = 7
MAX_WORDS_OF_PHRASE = 8


def with_result_category(
    df: DataFrame, text_col: str, lexicon: Mapping[str, Sequence[str]] = LEXICON
) -> DataFrame:
    """Classify a cleaned text column, adding its category (`meaning`) and rule type (`matched_by`).

    A short phrase takes the category of its terms if they agree; a negation before a positive term
    makes it negative. Longer text is a `report` regardless of its terms. Text that matches no rule or
    uses any other negation stays `unmapped`, so it can be reviewed to extend the lexicon.
    """
    terms = [term for category_terms in lexicon.values() for term in category_terms]
    category_by_term = map_from_arrays(
        lit(terms),
        lit(
            [
                category
                for category, category_terms in lexicon.items()
                for _ in category_terms
            ]
        ),
    )
    folded_text = col("_folded")
    words = col("_words")

    def get_category(term: Column) -> Column:
        return try_element_at(category_by_term, term)

    def is_fuzzy_match(term: Column) -> Column:
        """Match at edit distance 1 with the same first letter, since a one-letter prefix can negate a term."""
        return (levenshtein(words, term, 1) == 1) & words.startswith(left(term, lit(1)))

    fuzzy_categories = array_distinct(
        transform(F.filter(lit(terms), is_fuzzy_match), get_category)
    )
    rules = {
        "notation": coalesce(
            *(
                when(is_full_match(folded_text, NOTATIONS[category]), category)
                for category in NOTATIONS
            )
        ),
        "term": get_category(words),
        "length": when(size(split(folded_text, " ")) > MAX_WORDS_OF_PHRASE, "report"),
        "phrase": _classify_phrase(words, lexicon),
        "typo": when(
            length(words) >= MIN_LENGTH_FOR_TYPO,
            _single_element_or_null(fuzzy_categories),
        ),
        "none": lit("unmapped"),
    }
    first_match = coalesce(
        *(
            when(
                category.isNotNull(),
                struct(category.alias("meaning"), lit(rule).alias("matched_by")),
            )
            for rule, category in rules.items()
        )
    )
    return (
        df.withColumn("_folded", btrim(fold_accents(col(text_col)), lit(". ")))
        .withColumn(
            "_words",
            trim(
                regexp_replace(
                    folded_text, rf"(?:[^a-z0-9]|\b(?:{AUXILIARIES})\b)++", " "
                )
            ),
        )
        .select(*df.columns, inline(array(first_match)))
    )


def _classify_phrase(words: Column, lexicon: Mapping[str, Sequence[str]]) -> Column:
    patterns = {
        category: "|".join(category_terms)
        for category, category_terms in lexicon.items()
    }
    positive_pattern = patterns.get("positive", "(?!)")
    negated_positive_pattern = rf"\b(?:(?:{NEGATIONS}) (?:\w+ ){{0,2}}?|{NEGATING_PREFIXES})(?:{positive_pattern})\b"
    remaining_text = regexp_replace(words, negated_positive_pattern, "")
    has_other_negation = regexp_replace(
        remaining_text, "|".join(patterns.values()), ""
    ).rlike(rf"\b(?:{NEGATIONS})\b")

    def match_categories(categories: Iterable[str]) -> Column:
        matches = (
            when(remaining_text.rlike(rf"\b(?:{patterns[category]})\b"), category)
            for category in categories
            if category in patterns
        )
        return array_distinct(
            array_compact(
                array(when(words.rlike(negated_positive_pattern), "negative"), *matches)
            )
        )

    return when(
        ~has_other_negation,
        coalesce(
            _single_element_or_null(match_categories(OUTCOMES)),
            _single_element_or_null(match_categories(lexicon)),
        ),
    )


def _single_element_or_null(values: Column) -> Column:
    return when(size(values) == 1, get(values, 0))


def build_term_mapping(exams: DataFrame) -> DataFrame:
    """Return each analyte's non-numeric results with their category, row count and distinct origin count.

    The mapping joins back to valid exams on `de_analito` and `de_resultado`. The rules run once
    per distinct text, not once per row.
    """
    result_counts = (
        exams.filter(
            ~is_full_match(col("de_resultado"), f"(?:[<>] ?)?{NUMBER_PATTERN}")
        )
        .groupBy("de_analito", "de_resultado")
        .agg(
            count("*").alias("row_count"), count_distinct("de_origem").alias("origins")
        )
    )
    return with_result_category(result_counts, "de_resultado").select(
        "de_analito", "de_resultado", "meaning", "matched_by", "row_count", "origins"
    )
