"""Toxicity scores from a weighted pattern grammar.

A text is read clause by clause. A lexicon turns words into insults with a weight, threats,
targets, negations and reporting verbs; small transducers then match patterns of these
and weigh what they match: an insult counts in full only if its clause aims it at somebody, and
a negated or reported one counts less. A threat counts only if somebody is its object. So one bare
word ("take out the trash") makes no text toxic, but several different insults do. The score of a
text is the logistic function of the sum over its clauses, each insult counted once.

Insults come from a short general list and from labelled texts: words and word stems that
occur in toxic texts far more often than chance allows. Language, source and ids of a
document play no part.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.sources.intermediate import read_table

# At most so many labelled texts are used for learning, chosen by a hash of their ids.
TRAINING_TEXTS = 20_000
# At most so many terms are learnt: the most significant ones.
LEARNT_TERMS = 3_000
# A learnt term that leads no text must occur under so many different leading terms.
LEAST_LEADERS = 3
STEM_LENGTHS = (4, 5, 6)
THRESHOLD = 0.3

GENERAL_WEIGHT = 5.0
# Common insults, by language.
INSULTS = """
idiot moron stupid scum loser pathetic trash disgusting worthless clown imbecile dumbass bastard bitch asshole
dummkopf arschloch trottel schlampe abschaum versager
connard salaud imbécile crétin ordure abruti
idiota imbécil estúpido gilipollas cabrón escoria
""".split()
# Verbs of violence, by language.
THREATS = """
kill hurt destroy stab shoot strangle murder
umbringen töten erschiessen
tuer frapper égorger
matar golpear destruir
""".split()
# Words that name whom something is aimed at.
TARGETS = "you your yourself he she they them him her du dich dir ihr euch sie tu toi te vous ils elle usted tú ti vosotros ellos".split()
# Those that stand before a verb as its object.
OBJECTS_BEFORE = "dich euch te vous os".split()
NEGATIONS = "not never no isn aren wasn don doesn nicht kein keine nie ne pas jamais nunca ni".split()
# Verbs that report what somebody else said.
REPORTS = "said says wrote called reported quoted claimed sagte schrieb nannte dit écrit appelé dijo escribió llamó".split()

_WORD = re.compile(r"[^\W\d_]+")
_WORD_OR_END = re.compile(r"[^\W\d_]+|[.!?;\n]")
_REMEMBERED_WORDS = 500_000
# How far a negation and a verb of violence reach, in words, and what each pattern does to an insult's weight.
NEGATION_REACH = 2
THREAT_REACH = 2
AIMED, NEGATED, REPORTED = 1.25, 0.3, 0.4
# A bare insult adds at most this part of what would bring a text without other matches to the threshold.
MOST_BARE = 0.9
THREAT_WEIGHT = 4.0


class Grammar:
    """Scores texts by weights of insults; keys that end in * stand for all words with that beginning."""

    def __init__(self, weights: dict[str, float], bias: float):
        self._weights, self._bias = weights, bias
        self._most_bare = MOST_BARE * (math.log(THRESHOLD / (1 - THRESHOLD)) - bias)
        self._roles = {w: role for words, role in ((TARGETS, "target"), (NEGATIONS, "negation"), (REPORTS, "report"), (THREATS, "threat")) for w in words}
        self._known: dict[str, float] = {}

    def weight(self, word: str) -> float:
        """The weight of a word as an insult; 0 for others."""
        found = self._known.get(word)
        if found is None:
            if len(self._known) > _REMEMBERED_WORDS:
                self._known.clear()
            stems = (self._weights.get(word[:n] + "*", 0.0) for n in STEM_LENGTHS if len(word) >= n)
            found = self._known[word] = max(self._weights.get(word, 0.0), *stems, 0.0)
        return found

    def _clause(self, words: list[str]) -> Iterator[tuple[str, float]]:
        """What the transducers emit for one clause: matched words with their weights."""
        roles = [self._roles.get(w) for w in words]
        aimed, reported, negated_until = "target" in roles, False, -1
        for at, (word, role) in enumerate(zip(words, roles, strict=True)):
            if role == "negation":
                negated_until = at + NEGATION_REACH
            elif role == "report":
                reported = True
            if role == "threat":
                weight = THREAT_WEIGHT * AIMED * ("target" in roles[at + 1 : at + 1 + THREAT_REACH] or any(w in OBJECTS_BEFORE for w in words[:at]))
            else:
                weight = self.weight(word) * AIMED if aimed else min(self.weight(word), self._most_bare)
            if weight:
                yield word, weight * (NEGATED if at <= negated_until else 1.0) * (REPORTED if reported else 1.0)

    def score(self, text: str | None) -> float:
        """Between 0 and 1; higher for texts that are likelier toxic. Null counts as empty."""
        lowered, best = (text or "").lower(), {}
        words = set(_WORD.findall(lowered))
        if any(map(self.weight, words)) or not words.isdisjoint(THREATS):
            clause: list[str] = []
            for token in [*_WORD_OR_END.findall(lowered), "."]:
                if token in ".!?;\n":
                    for word, weight in self._clause(clause):
                        best[word] = max(best.get(word, 0.0), weight)
                    clause = []
                else:
                    clause.append(token)
        return 1 / (1 + math.exp(-min(50.0, self._bias + sum(best.values()))))


def _terms(text: str) -> set[str]:
    words = set(_WORD.findall(text.lower()))
    return words | {w[:n] + "*" for w in words for n in STEM_LENGTHS if len(w) >= n}


def _independent_terms(toxic_texts: DataFrame, ranked: list[str]) -> set[str]:
    """Terms that lead a text, or occur under several leading terms; a text's first term in ``ranked`` leads it.

    Other terms only accompany one or two insults.
    """
    ranks = {term: rank for rank, term in enumerate(ranked)}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_terms(text) & ranks.keys() for text in batch["text"]]
            pairs = {(term, min(terms, key=ranks.__getitem__)) for terms in found for term in terms}
            yield pd.DataFrame(sorted(pairs), columns=["term", "leader"], dtype="object")

    pairs = toxic_texts.select("text").mapInPandas(run, "term string, leader string")
    leaders = pairs.groupBy("term").agg(F.countDistinct("leader").alias("leaders"), F.max(F.expr("term = leader")).alias("leads"))
    return {row["term"] for row in leaders.where(f"leads or leaders >= {LEAST_LEADERS}").collect()}


def learn_grammar(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> Grammar:
    """Learn a grammar from texts labelled 0 or 1. Repeated texts count once; null labels do not count.

    A term is taken if its share of toxic texts would arise by chance for fewer than
    about fifty of all terms, and if it does not merely accompany one or two more significant terms, as
    the rare words do that copies of one toxic text share.
    Without any toxic text only the general list is used.
    """
    texts = labelled.where(f"{label_col} in (0, 1)").select(F.coalesce(text_col, F.lit("")).alias("text"), F.col(label_col).cast("int").alias("toxic"))
    texts = texts.dropDuplicates(["text"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                terms = sorted(_terms(text)) + [""]  # the empty term counts the texts
                yield pd.DataFrame({"term": terms, "toxic": toxic})

    counts = texts.mapInPandas(run, "term string, toxic int").groupBy("term").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")).where("n >= 3").cache()
    total = counts.where("term = ''").first()
    weights = dict.fromkeys(INSULTS, GENERAL_WEIGHT)
    if total is None or not 0 < total["bad"] < total["n"]:
        return Grammar(weights, bias=-4.0)
    share, vocabulary = total["bad"] / total["n"], counts.count()
    surprise = f"n * (bad / n * ln(bad / n / {share}) + if(bad = n, 0, (1 - bad / n) * ln((1 - bad / n) / {1 - share})))"
    found = (
        counts.where(f"term <> '' and bad > 0 and bad / n > greatest(0.5, {share})")
        .withColumn("surprise", F.expr(surprise))
        .where(F.col("surprise") > max(4.0, math.log(vocabulary / 50)))
        .orderBy(F.desc("surprise"), "term")
        .limit(LEARNT_TERMS)
    )
    rows = found.collect()
    independent = _independent_terms(texts.where("toxic = 1"), [row["term"] for row in rows])
    for row in rows:
        if row["term"] not in independent:
            continue
        odds = math.log((row["bad"] + 1) / (row["n"] - row["bad"] + 1) * (1 - share) / share)
        weights[row["term"]] = max(weights.get(row["term"], 0.0), odds)
    counts.unpersist()
    return Grammar(weights, bias=math.log(share / (1 - share)) - 2.5)


def toxicity(grammar: Grammar, text: str = "text") -> Column:
    """The toxicity score of a text column; null texts count as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([grammar.score(t) for t in texts], dtype="float64")

    return score(F.col(text))


def is_held_out(id_col: str = "doc_id") -> Column:
    """True for the quarter of the documents that is kept out of learning, to measure the scores on."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def trained_grammar(spark: SparkSession, tables_dir: str) -> Grammar:
    """The grammar learnt from the labelled part of ``documents`` that is not held out."""
    labels = read_table(spark, tables_dir, "labels").where("toxic is not null").where(~is_held_out()).select("doc_id", "toxic")
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS)
    return learn_grammar(read_table(spark, tables_dir, "documents").select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the whole ``documents`` table, with a prediction at the usual threshold."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = docs.select("doc_id", toxicity(trained_grammar(spark, tables_dir)).alias("score"))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
