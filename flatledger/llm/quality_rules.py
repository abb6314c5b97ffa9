"""Filter documents with a human-readable decision list learned from labels.

The statistics and rules are native Spark expressions, so applying them needs no Python UDF or shuffle.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from flatledger.llm.frames import (
    sample_labelled_documents,
    text_or_empty,
    with_struct_fields,
)
from flatledger.llm.rule_learning import Rule, learn_rules
from flatledger.llm.text_statistics import RATIOS, text_statistics

# Always applied first: reject documents that are too short to assess or more than half repeated phrases.
BASE_RULES = ("n_words < 50", "100 * n_repeat_words > 50 * n_words")


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_documents: int = 20_000,
) -> list[Rule]:
    """Learn rules to reject documents that pass the base rules but have `label` 0. Return no rules if there are none.

    Training uses the text statistics of a deterministic sample of at most `max_documents` labelled documents.
    """
    sample = sample_labelled_documents(docs, labels, label, max_documents)
    statistics = with_struct_fields(sample, text_statistics(col("text"))).where(
        f"NOT ({' OR '.join(BASE_RULES)})"
    )
    # Deduplicate by id so that duplicate ids can't push the sample above max_documents.
    examples = statistics.groupBy("lot").agg(
        F.min(struct("label", *RATIOS)).alias("example")
    )
    matrix = np.array(
        [example for _, example in sorted(examples.collect())], float
    ).reshape(-1, 1 + len(RATIOS))
    return learn_rules(dict(zip(RATIOS, matrix.T[1:], strict=True)), matrix[:, 0] == 0)


def first_failed_rule(
    rules: Sequence[Rule], statistics: Mapping[str, Column] | DataFrame
) -> Column:
    """Build a CASE expression returning the text of the first rule that rejects a row, or null if none does."""
    cases = [(expr(rule), rule) for rule in BASE_RULES]
    cases += [
        (reduce(and_, (cond.holds(statistics) for cond in rule.conditions)), str(rule))
        for rule in rules
    ]
    return reduce(lambda acc, case: acc.when(*case), cases[1:], when(*cases[0]))


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the text statistics and the `base_failed`, `broken_rule` and `kept` columns.

    A null or empty text has no words, so it fails the first base rule. Each row is evaluated independently.
    """
    docs_with_stats = with_struct_fields(docs, text_statistics(text_or_empty()))
    failed_rule = first_failed_rule(rules, docs_with_stats)
    return docs_with_stats.withColumns(
        {
            "base_failed": expr(" OR ".join(BASE_RULES)),
            "broken_rule": failed_rule,
            "kept": failed_rule.isNull(),
        }
    )
