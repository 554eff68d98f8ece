"""Removing repeated and nearly repeated lines across documents.

Lines are normalised to their words (lower case, runs of letters and digits). Two lines are
similar if at most one word, or a tenth of the words, was changed, added or removed; lines under
five words must be equal. Of each connected group of lines the first occurrence stays.

Each line is described by marks, such that similar lines always share one. With one edit, as in
lines under 20 words, the first or the last half of the words stays as it is. Longer lines within
their edits have at least six consecutive words in common, from 32 words on eight. So each stretch
of that length gives one mark: of the groups of three or four words in it, the greatest in
an order that is the same for all lines. Groups of long words come first in it, because few lines share them.

Many lines can be alike, so not all of them are compared: first each line with one anchor per
mark, then with a second one among the lines that are still apart, and at last only lines that this has not
yet connected. Marks that belong to the same lines count once. Each line also carries the
parities of 128 groups of words, and how many of its words are in each of 16 groups. An edit changes
these little, so most lines that only have a passage, or words repeated over and over, in common are
told apart before their words are fetched.

Tables written on the way hold numbers for each occurrence of a line, and words only once for
each different line. Each is removed after its last use.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.operators.components import connected_components
from roomledger.sources.intermediate import materialize_at, read_table, remove_folder

MOST_EDITS_PERCENT = 10
# In a shorter line, one other word can change all that it says.
LEAST_WORDS = 5

# The words of a line, joined by single spaces.
NORMALISED = r"btrim(regexp_replace(lower(line), '[^\\p{L}\\p{N}]+', ' '))"
# Parities of 128 groups of words, as two numbers of 64 bits.
_PARITIES = "aggregate(numbers, 0L, (found, w) -> if((w & 64) = {half}, found ^ shiftleft(1L, cast(w & 63 as int)), found))"
PARITIES = {"parities": _PARITIES.format(half=0), "more_parities": _PARITIES.format(half=64)}
# Words in each of 16 groups, as four numbers that hold four counts of 16 bits. They fit in lines of up to MOST_COUNTED words.
_COUNTS = "aggregate(numbers, 0L, (found, w) -> if((shiftright(w, 7) & 3) = {quarter}, found + shiftleft(1L, cast(16 * (shiftright(w, 9) & 3) as int)), found))"
COUNTS = {f"counts_{quarter}": _COUNTS.format(quarter=quarter) for quarter in range(4)}
MOST_COUNTED = (1 << 16) - 1
DESCRIPTION = ("line_key", "size", *PARITIES, *COUNTS)
# One character per word, so that an edit distance of texts counts words: 2**14 letters from U+4000.
# Different words can share a letter, so pairs found by letters must also have few words that only one line holds.
# That leaves one case open: two such words that stand in both lines, in another order. Equal lines are told by a 64-bit hash.
WORD_LETTERS = "decode(unhex(array_join(transform(words, w -> lpad(hex(16384 | (xxhash64(w) & 16383)), 4, '0')), '')), 'UTF-16BE')"
# Words as numbers: greater for longer words, then by hash. The sum of up to four stands for a group of words, and fits as well.
_NUMBERS = "transform(words, w -> shiftleft(cast(least(31, octet_length(w)) as bigint), 55) | shiftrightunsigned(xxhash64(w), 9))"


def _merged(numbers: str, apart: int, merge: str) -> str:
    """Each number merged with the one ``apart`` places after it."""
    left = f"size({numbers}) - {apart}"
    return f"if(size({numbers}) > {apart}, zip_with(slice({numbers}, 1, {left}), slice({numbers}, {apart + 1}, {left}), (v, w) -> {merge}), array())"


def _halves(longer: str) -> str:
    """The first and the last half of the words, for a pair of lines of which the longer has ``longer`` words."""
    half = f"cast(({longer}) div 2 as int)"
    return f"xxhash64({longer}, 1, slice(numbers, 1, {half})), xxhash64({longer}, 2, slice(numbers, {half} - ({longer}), ({longer}) - {half}))"


def _with_marks(lines: DataFrame) -> DataFrame:
    """Add the marks to lines with ``numbers``, their words as numbers.

    A line takes part in each way of marking that a similar, longer line may use.
    """
    size, joined, greatest = "size(numbers)", "v + w", "if(v > w, v, w)"
    steps = {
        "pairs": f"if({size} >= 18, {_merged('numbers', 1, joined)}, array())",
        "threes": f"if({size} <= 31, {_merged('pairs', 1, joined)}, array())",
        "fours": f"if({size} >= 29, {_merged('pairs', 2, joined)}, array())",
        # The greatest of each four groups of three words, and of each five groups of four words.
        "threes_of_2": _merged("threes", 1, greatest),
        "threes_of_4": _merged("threes_of_2", 2, greatest),
        "fours_of_2": _merged("fours", 1, greatest),
        "fours_of_4": _merged("fours_of_2", 2, greatest),
        "fours_of_5": _merged("fours_of_4", 1, greatest),
        "halves": f"if({size} < 20, array({_halves(size)}, {_halves(size + ' + 1')}), array())",
        "marks": "array_distinct(concat(halves, threes_of_4, fours_of_5))",
    }
    for name, value in steps.items():
        lines = lines.withColumn(name, F.expr(value))
    return lines


def _edits(a: str, b: str) -> str:
    """How many edits lines of ``a`` and ``b`` words may be apart."""
    return f"cast(greatest(100, {a} * {MOST_EDITS_PERCENT}, {b} * {MOST_EDITS_PERCENT}) div 100 as int)"


def _occurrences(texts: DataFrame) -> DataFrame:
    """Each line of (doc, lines) with its words and a key of them; lines without letters or digits are left out."""
    lines = texts.select("doc", F.posexplode("lines").alias("at", "line")).select("doc", "at", F.expr(NORMALISED).alias("line"))
    return lines.where("line <> ''").withColumn("line_key", F.xxhash64("line"))


def _numbered(lines: DataFrame) -> DataFrame:
    """Lines with ``numbers``, their words as numbers, instead of their text."""
    return lines.select("line_key", "n", F.split("line", " ").alias("words")).select("line_key", "n", F.expr(_NUMBERS).alias("numbers"))


def shared_marks(lines: DataFrame, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Lines that share a mark with another one, as (mark, line_key).

    Nearly all marks belong to one line only. They are shuffled once, without anything else of their line.
    Of marks that belong to the same lines one is kept, as the others would only give the same pairs again.
    """
    numbered = _numbered(lines).where(f"size(numbers) >= {LEAST_WORDS}")
    # Every line has marks. The outer form spares Spark's check for empty arrays, which would compute them once more.
    marks = _with_marks(numbered).select("line_key", F.explode_outer("marks").alias("mark"))
    # The join below drops nulls. Only if they are dropped here does Spark see that both uses need the same shuffle.
    marks = marks.where("mark is not null").repartition("mark")
    # The greatest and smallest line differ where a mark is shared.
    sets = marks.groupBy("mark").agg(F.min("line_key").alias("low"), F.max("line_key").alias("high"), F.count("*").alias("n"), F.expr("bit_xor(xxhash64(line_key))").alias("all"))
    shared = sets.where("low < high").groupBy("low", "high", "n", "all").agg(F.min("mark").alias("mark")).select("mark")
    return keep(marks.join(shared.hint("merge"), "mark"), "shared-marks")


def _described(lines: DataFrame) -> DataFrame:
    """The number of occurrences and the description of each line."""
    return _numbered(lines).select("line_key", "n", F.size("numbers").alias("size"), *[F.expr(value).alias(name) for name, value in (PARITIES | COUNTS).items()])


def _may_be_similar(a: str, b: str) -> str:
    """Whether sizes, parities and counts allow two lines to be similar; their columns start with ``a`` and ``b``.

    A changed word alters two parities or counts. An added or removed one alters one, and there are
    at least as many of those as the sizes differ by.
    """
    edits, longer = _edits(f"{a}size", f"{b}size"), f"abs({a}size - {b}size)"
    parities = " + ".join(f"bit_count({a}{name} ^ {b}{name})" for name in PARITIES)
    count = "(shiftrightunsigned({}, {}) & 65535)"
    counts = " + ".join(f"abs({count.format(a + name, at)} - {count.format(b + name, at)})" for name in COUNTS for at in range(0, 64, 16))
    most = f"2 * {edits} - {longer}"
    return f"{longer} <= {edits} and {parities} <= {most} and (greatest({a}size, {b}size) > {MOST_COUNTED} or {counts} <= {most})"


def _with_anchors(marked: DataFrame) -> DataFrame:
    """Add to each line of a set its anchor, the most frequent line of the set."""
    anchors = marked.groupBy("mark").agg(F.max(F.struct("n", *DESCRIPTION)).alias("top"))
    top = [F.col(f"top.{c}").alias(f"anchor_{c}") for c in DESCRIPTION]
    return marked.drop("n").join(anchors.select("mark", *top), "mark")


def _anchor_pairs(sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of each line and the anchors of its sets that may be similar."""
    near = sets.where("line_key <> anchor_line_key").where(_may_be_similar("", "anchor_"))
    return near.select(F.col("anchor_line_key").alias("a"), F.col("line_key").alias("b")).distinct()


def _grouped_sets(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """The sets without their anchors, with each line's group and whether that is apart from the anchor's."""
    return (
        sets.where("line_key <> anchor_line_key")
        .join(groups.toDF("line_key", "own"), "line_key", "left")
        .join(groups.toDF("anchor_line_key", "anchor_own"), "anchor_line_key", "left")
        .select("mark", *DESCRIPTION, F.coalesce("own", "line_key").alias("group"), F.coalesce("anchor_own", "anchor_line_key").alias("anchor_group"))
        .withColumn("apart", F.expr("group <> anchor_group"))
        .drop("anchor_group")
    )


def _second_anchor_pairs(grouped: DataFrame) -> DataFrame:
    """Pairs (a, b) of one line in each set that is apart from the anchor, and the lines in other groups that may be similar.

    The line is another one in each set, so that lines with several marks in common meet several of them.
    """
    top = F.max(F.struct(F.xxhash64("mark", "line_key").alias("order"), *DESCRIPTION, "group")).alias("top")
    second = grouped.where("apart").groupBy("mark").agg(top).select("mark", *[F.col(f"top.{c}").alias(f"a_{c}") for c in (*DESCRIPTION, "group")])
    near = grouped.join(second, "mark").where("a_group <> group").where(_may_be_similar("a_", ""))
    return near.select(F.least("a_line_key", "line_key").alias("a"), F.greatest("a_line_key", "line_key").alias("b")).distinct()


def _open_pairs(grouped: DataFrame) -> DataFrame:
    """Pairs of lines in one set that are in different groups and have not been compared.

    At least one line of such a pair is not in its anchor's group, so pairs are made from those lines only.
    """
    apart = grouped.where("apart").drop("apart").toDF("mark", *(f"a_{c}" for c in (*DESCRIPTION, "group")))
    return (
        apart.join(grouped, "mark")
        .where("a_group <> group and (not apart or a_line_key < line_key)")
        .where(_may_be_similar("a_", ""))
        .select(F.least("a_line_key", "line_key").alias("a"), F.greatest("a_line_key", "line_key").alias("b"))
        .distinct()
    )


def _similar_pairs(pairs: DataFrame, lines: DataFrame, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The pairs of lines in which at most one word, or a tenth of the words, was changed, added or removed."""
    letters = lines.select("line_key", F.split("line", " ").alias("words")).select("line_key", F.expr(WORD_LETTERS))
    edits = _edits("char_length(letters_a)", "char_length(letters_b)")
    near = pairs.join(letters.toDF("a", "letters_a"), "a").join(letters.toDF("b", "letters_b"), "b").where(f"levenshtein(letters_a, letters_b, {edits}) >= 0")
    near = keep(near.select("a", "b", F.expr(edits).alias("edits")), "near-lines")
    # Texts are shuffled, not their arrays of words, which take several times the space.
    texts, only_in = lines.select("line_key", "line"), "size(array_except(split({}, ' '), split({}, ' '))) <= edits"
    return (
        near.join(texts.toDF("a", "line_a"), "a")
        .join(texts.toDF("b", "line_b"), "b")
        .where(only_in.format("line_a", "line_b"))
        .where(only_in.format("line_b", "line_a"))
        .select("a", "b")
    )


def repeated_lines(texts: DataFrame) -> DataFrame:
    """Lines to remove from a table of (doc, lines), as (doc, at); ``at`` counts the lines of a document from 0."""
    spark, folders = texts.sparkSession, {}

    def keep(rows: DataFrame, name: str) -> DataFrame:
        table, folders[name] = materialize_at(rows, name)
        return table

    def drop(*names: str) -> None:
        for name in names:
            remove_folder(spark, folders.pop(name))

    lines = keep(_occurrences(texts).groupBy("line_key").agg(F.min(F.struct("doc", "at")).alias("first"), F.count("*").alias("n"), F.min("line").alias("line")), "lines")
    shared = shared_marks(lines, keep)
    # From here on, only the texts of lines that share a mark are read.
    compared = keep(lines.drop("first").join(shared.select("line_key").distinct(), "line_key", "left_semi"), "compared-lines")
    marked = keep(shared.join(_described(compared), "line_key"), "marked-lines")
    sets = keep(_with_anchors(marked), "line-sets")
    drop("shared-marks", "marked-lines")

    near_anchor = keep(_similar_pairs(_anchor_pairs(sets), compared, keep), "anchor-pairs")
    drop("near-lines")
    groups = keep(connected_components(near_anchor, "a", "b"), "first-groups")
    grouped = keep(_grouped_sets(sets, groups), "line-groups")
    near_second = keep(_similar_pairs(_second_anchor_pairs(grouped), compared, keep), "second-anchor-pairs")
    drop("near-lines", "line-groups", "anchor-pairs")
    groups = keep(connected_components(groups.union(near_second), "node", "component"), "second-groups")
    grouped = keep(_grouped_sets(sets, groups), "line-groups")
    drop("line-sets", "first-groups", "second-anchor-pairs")
    rest = keep(_similar_pairs(_open_pairs(grouped), compared, keep), "other-pairs")
    drop("near-lines", "line-groups", "compared-lines")

    groups = connected_components(groups.union(rest), "node", "component").withColumnRenamed("node", "line_key")
    # Only lines that occur again or have a similar one can go.
    repeated = lines.select("line_key", "first", "n").join(groups, "line_key", "left").where("n > 1 or component is not null")
    repeated = keep(repeated.select("line_key", "first", F.coalesce("component", "line_key").alias("component")), "repeated-lines")
    drop("lines", "second-groups", "other-pairs")
    kept = repeated.groupBy("component").agg(F.min("first").alias("kept"))
    places = _occurrences(texts).select("doc", "at", "line_key")
    removed = places.join(repeated.select("line_key", "component").join(kept, "component"), "line_key").where("struct(doc, at) <> kept").select("doc", "at")
    removed = keep(removed, "removed-lines")
    drop("repeated-lines")
    return removed


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: document (a struct of all its columns), kept_text, n_lines, n_removed.

    Of each group of repeated or similar lines, the one in the smallest id, and there the
    first, stays. Lines without letters or digits always stay. A null text stays null and
    has no lines. Ids may repeat: rows with the same id and text count as one document and
    keep the same lines.
    """
    doc = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"))
    removed = repeated_lines(docs.select(doc.alias("doc"), F.split(text_col, "\n").alias("lines")))
    removed = removed.groupBy("doc").agg(F.collect_set("at").alias("removed"))
    whole = docs.select(F.struct("*").alias("document"), doc.alias("doc"))
    lines = whole.join(removed, "doc", "left").withColumn("lines", F.split(F.col("document").getField(text_col), "\n"))
    kept = F.expr("array_join(filter(lines, (line, at) -> removed is null or not array_contains(removed, at)), '\\n')")
    return lines.select(
        "document",
        kept.alias("kept_text"),
        F.expr("if(lines is null, 0L, cast(size(lines) as bigint))").alias("n_lines"),
        F.expr("if(removed is null, 0L, cast(size(removed) as bigint))").alias("n_removed"),
    )


def document_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``documents`` table without repeated lines."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return dedup_lines(docs).select("document.doc_id", "n_lines", "n_removed", "kept_text")
