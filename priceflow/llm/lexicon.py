"""Lexicons for the toxicity features: a small built-in one, and one learned from labelled documents.

A term with a trailing space matches a whole word; any other term matches as a word prefix.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.sources.scratch import materialize_with_metrics

# Common English insults, profanity and violent terms, plus second-person forms in four languages.
INSULTS = (
    "clown coward creep disgusting dumb fool freak garbage hypocrite idiot ignorant imbecile jerk liar loser moron "
    "pathetic pig scum stupid trash ugly useless worthless"
).split()
PROFANITY = "ass asshole bastard bitch bullshit crap damn dick fuck fucking piss prick shit".split()
THREATS = "choke destroy die hate hurt kill murder punch shoot stab strangle".split()
SECOND_PERSON = (
    "you your yours yourself you're u du dich dir dein deine euch tu toi vous votre tú usted ustedes vosotros"
).split()

STEM_LENGTHS = (4, 5, 6, 7)
MAX_WORD_LENGTH = 40
# Hypothesized fraction of a toxic term's occurrences that are toxic, tested against the base rate over all words.
_TOXIC_SHARE = 0.97


def _count_terms(labelled: DataFrame, num_folds: int) -> DataFrame:
    """Count the `toxic` and `clean` occurrences of each `term` per fold.

    A word is counted once per document. In toxic documents it is also deduplicated by context (previous and next
    word), so a heavily duplicated text does not make its harmless words look toxic.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}]+"), 0)
    tokens = labelled.select("doc_id", "fold", "label", words.alias("words"))
    clean = tokens.filter("label = 0").selectExpr(
        "fold", "explode(array_distinct(words)) word", "0L toxic", "1L clean"
    )
    toxic = (
        tokens.filter("label = 1")
        .selectExpr("doc_id", "fold", "words", "posexplode(words) AS (place, word)")
        .groupBy(
            "word", F.expr("xxhash64(get(words, place - 1), get(words, place + 1))")
        )
        .agg(F.min("doc_id").alias("doc_id"), F.min_by("fold", "doc_id").alias("fold"))
        .selectExpr("doc_id", "fold", "word", "1L toxic", "0L clean")
        .distinct()
    )
    sums = [
        F.expr(f"sum(if(fold = {fold}, {label}, 0)) AS {label}_{fold}")
        for label in ("toxic", "clean")
        for fold in range(num_folds)
    ]
    counts = (
        clean.union(toxic.drop("doc_id"))
        .groupBy("word")
        .agg(*sums)
        .filter(f"length(word) <= {MAX_WORD_LENGTH}")
    )
    stems = (
        f"if(length(word) >= {length}, left(word, {length}), null)"
        for length in STEM_LENGTHS
    )
    terms = F.expr(
        f"explode(array_compact(array(word || ' ', {', '.join(stems)})))"
    ).alias("term")
    return (
        counts.select(terms, "*")
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in counts.columns[1:]))
    )


def learn_lexicons(labelled: DataFrame, num_folds: int) -> list[list[str]]:
    """Learn the terms associated with label 1 in a bounded sample.

    Returns one lexicon per held-out fold, followed by one learned from all folds. A term is selected if its
    log-likelihood ratio exceeds the log of the number of terms, which corrects for multiple comparisons.
    """
    toxic_sql, clean_sql = (
        " + ".join(f"{label}_{fold}" for fold in range(num_folds))
        for label in ("toxic", "clean")
    )
    metrics = {
        "terms": "count(*)",
        "toxic": f"sum({toxic_sql})",
        "clean": f"sum({clean_sql})",
    }
    counts, totals = materialize_with_metrics(
        _count_terms(labelled, num_folds), metrics, keep=f"{toxic_sql} > 1"
    )
    base_rate = (
        totals["toxic"] / (totals["toxic"] + totals["clean"]) if totals["terms"] else 0
    )
    if not 0 < base_rate < _TOXIC_SHARE:
        return [[] for _ in range(num_folds + 1)]
    toxic_weight = math.log(_TOXIC_SHARE / base_rate)
    clean_weight = math.log((1 - base_rate) / (1 - _TOXIC_SHARE))
    llrs = [
        F.col(f"toxic_{fold}") * toxic_weight - F.col(f"clean_{fold}") * clean_weight
        for fold in range(num_folds)
    ]
    selected = [
        sum(llrs) - held_out_llr > math.log(totals["terms"])
        for held_out_llr in (*llrs, 0)
    ]
    rows = (
        counts.select("term", F.array(*selected).alias("telling"))
        .filter("array_contains(telling, true)")
        .collect()
    )
    return [
        sorted(row.term for row in rows if row.telling[lexicon_index])
        for lexicon_index in range(num_folds + 1)
    ]
