"""Quality rules for texts: repetition, and distance from how a language usually looks.

The base rules count words, symbols, repeated lines and repeated word sequences. A text
that passes them is then compared with the references of its language: the mean
shares of character classes and of common words over all texts of that language. It is
rejected if the Jensen-Shannon distance of either histogram is too large. Short
texts say too little about shares, so they are not compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.sources.intermediate import materialize, read_table

SPACE = r"[\\x20\\x09-\\x0D]"
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
WINDOW = 8
# Guards and limits of the comparison with the language's references.
LEAST_COMPARED_CHARS, LEAST_COMPARED_WORDS = 400, 80
MOST_CLASS_DISTANCE, MOST_WORD_DISTANCE = 0.28, 0.27

CHARACTER_CLASSES = {"lower": r"\\p{Ll}", "upper": r"\\p{Lu}", "digit": r"\\p{N}", "mark": r"[\\p{P}\\p{S}]"}
COMMON_WORDS = {
    "en": "the of and to in is that it was for".split(),
    "de": "der die und in den von zu das mit sich".split(),
    "fr": "de la le et les des en un du une".split(),
    "es": "de la que el en y a los se del".split(),
}


def _repeated_words(words: str) -> str:
    """SQL for the number of words that lie in a window found twice or more in the same text.

    Each ``transform(array(x), name -> ...)[0]`` gives a value a name, so that it is computed once.
    """
    return f"""
    if(size({words}) < {WINDOW}, 0L, transform(array(
        transform(sequence(1, size({words}) - {WINDOW - 1}), i -> xxhash64(slice({words}, i, {WINDOW})))
      ), h -> if(size(array_distinct(h)) = size(h), 0L, transform(array(
        array_sort(transform(h, (x, i) -> struct(x as x, i as i)))
      ), s -> transform(array(
        array_sort(transform(filter(s, (e, i) -> coalesce(e.x = get(s, i - 1).x, false) or coalesce(e.x = get(s, i + 1).x, false)), e -> e.i))
      ), p -> aggregate(transform(p, (at, i) -> least({WINDOW}, coalesce(get(p, i + 1) - at, {WINDOW}))), 0L, (a, b) -> a + b))[0])[0]))[0])
    """


def measure_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Counts for the rules, one row per text; a null text has no words."""
    common = sorted({w for words in COMMON_WORDS.values() for w in words})
    own = " ".join(f"when '{lang}' then array({', '.join(map(repr, words))})" for lang, words in COMMON_WORDS.items())
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), F.col(lang_col).alias("lang"))
    measured = f"""
    transform(array(array_remove(split(text, '{SPACE}+'), '')), w -> struct(
      cast(size(w) as bigint) as n_words,
      {_repeated_words("w")} as n_repeat_words,
      transform(array(filter(transform(w, x -> lower(x)), x -> x in ({', '.join(map(repr, common))}))),
        c -> transform(case lang {own} else cast(array() as array<string>) end, x -> size(filter(c, y -> y = x))))[0] as common))[0]
    """
    lines = "transform(array(filter(split(text, '\\\\n'), l -> l rlike '[^\\\\x20\\\\x09-\\\\x0D]')), l -> cast(size(l) - size(array_distinct(l)) as bigint))[0]"
    return texts.select(
        "id",
        "lang",
        F.expr(measured).alias("m"),
        F.expr(f"cast(char_length(regexp_replace(text, '{SPACE}+', '')) as bigint)").alias("word_chars"),
        F.expr("cast(char_length(text) - char_length(translate(text, '#*$%&|<>', '')) as bigint)").alias("n_symbols"),
        F.expr(lines).alias("n_dup_lines"),
        F.array(*(F.expr(f"regexp_count(text, '{pattern}')") for pattern in CHARACTER_CLASSES.values())).alias("classes"),
    ).select("id", "lang", "m.n_words", "word_chars", "n_symbols", "n_dup_lines", "m.n_repeat_words", "m.common", "classes")


def _distance(own: str, reference: str) -> str:
    """SQL for the Jensen-Shannon distance (0 to 1) of two arrays of shares."""
    part = "if({0} > 0, {0} * log2(2 * {0} / (p + q)), 0)"
    return f"sqrt(greatest(0, aggregate(zip_with({own}, {reference}, (p, q) -> {part.format('p')} + {part.format('q')}), 0D, (a, b) -> a + b) / 2))"


def judge_texts(measured: DataFrame) -> DataFrame:
    """Add base_failed, the distances from the language's references, and kept.

    The references are means over all measured texts that pass the base rules and are long
    enough. Texts in a language without references are judged by the base rules alone.
    """
    failed = f"n_words < {LEAST_WORDS} or 100 * n_repeat_words > {MOST_REPEATED_PERCENT} * n_words"
    shares = (
        measured.withColumn("base_failed", F.expr(failed))
        .withColumn("class_shares", F.expr("transform(array_append(classes, greatest(0, word_chars - aggregate(classes, 0, (a, b) -> a + b))), x -> x / greatest(1, word_chars))"))
        .withColumn("word_shares", F.expr("transform(array_append(common, n_words - aggregate(common, 0, (a, b) -> a + b)), x -> x / greatest(1, n_words))"))
        .withColumn("compared", F.expr(f"not base_failed and word_chars >= {LEAST_COMPARED_CHARS} and n_words >= {LEAST_COMPARED_WORDS}"))
    )
    n_classes, n_common = len(CHARACTER_CLASSES) + 1, max(map(len, COMMON_WORDS.values())) + 1
    mean = lambda column, n: F.array(*(F.avg(F.get(column, F.lit(i))) for i in range(n)))
    references = shares.where("compared").groupBy("lang").agg(mean("class_shares", n_classes).alias("class_reference"), mean("word_shares", n_common).alias("word_reference"))
    return (
        shares.join(references, "lang", "left")
        .withColumn("class_distance", F.expr(f"if(compared, {_distance('class_shares', 'class_reference')}, null)"))
        .withColumn("word_distance", F.expr(f"if(compared and size(common) > 0, {_distance('word_shares', 'word_reference')}, null)"))
        .withColumn("kept", F.expr(f"not base_failed and coalesce(class_distance, 0) <= {MOST_CLASS_DISTANCE} and coalesce(word_distance, 0) <= {MOST_WORD_DISTANCE}"))
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts and verdicts for the whole ``documents`` table."""
    measured = materialize(measure_texts(read_table(spark, tables_dir, "documents")), "measures")
    return judge_texts(measured).select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "class_distance", "word_distance"
    )
