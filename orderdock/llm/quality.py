"""Score text quality with a small rule ensemble trained on text statistics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderdock.llm.corpus import select_document_texts, deduplicate_documents
from orderdock.llm.rule_ensemble import RuleEnsemble
from orderdock.llm.text_statistics import STATISTICS, text_statistics
from orderdock.llm.trees import Boosting, collect_training_matrix, sample_training_rows
from orderdock.operators.aggregate import aggregate
from orderdock.operators.skew import repartition_small_input

# A low learning rate and feature subsampling diversify the trees, and hence the candidate rules.
_RULE_GENERATOR = Boosting(trees=60, depth=3, learning_rate=0.1, feature_share=0.5)


@dataclass(frozen=True)
class QualityClassifier:
    ensemble: RuleEnsemble

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_training_rows: int = 20_000,
        penalty: float = 1e-3,
    ) -> QualityClassifier:
        """Train the classifier on at most ``max_training_rows`` labelled documents.

        ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Null labels, conflicting
        labels and labels with no matching document are ignored. With only one class, every text
        gets the same score; with no labels, that score is 0.5. A higher ``penalty`` selects fewer
        rules.
        """
        texts = select_document_texts(docs)
        consistent_labels = aggregate(
            labels.where("quality IN (0, 1)"),
            ["doc_id"],
            label="min(quality)",
            most="max(quality)",
        ).where("label = most")
        matched_labels = consistent_labels.join(texts, "doc_id", "left_semi")
        sampled_labels = F.broadcast(
            sample_training_rows(matched_labels, "doc_id", max_training_rows)
        )
        training_df = (
            repartition_small_input(texts)
            .join(sampled_labels, "doc_id")
            .select(
                "label", text_statistics(docs.sparkSession, "text").alias("measured")
            )
            .select("label", "measured.*")
        )
        return cls(
            RuleEnsemble.fit(
                *collect_training_matrix(training_df, STATISTICS),
                _RULE_GENERATOR,
                penalty,
            )
        )

    def rules(self) -> list[tuple[str, float]]:
        """Return each learned condition and its contribution to the log-odds of good quality."""
        return self.ensemble.describe(STATISTICS)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability that the text is good.

        Scoring itself needs no shuffle. Null, empty and blank texts are scored as if all their
        statistics were 0.
        """
        docs = repartition_small_input(deduplicate_documents(docs.drop("score")))
        features_df = docs.withColumn(
            "score", text_statistics(docs.sparkSession, "text")
        )
        score_expr = self.ensemble.sql([f"score.{name}" for name in STATISTICS])
        return features_df.withColumn("score", F.expr(score_expr))
