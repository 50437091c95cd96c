"""A naive Bayes classifier that assigns each document a probability for every domain."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seealso.functions.numeric import hash_bucket
from seealso.llm.columns import evaluate_once, document_key, text_or_empty, words
from seealso.sources.scratch import materialize, release

# Words are hashed into this many features, which bounds the size of the broadcast model.
NUM_FEATURES = 2**15
MAX_DOMAINS = 256
SMOOTHING = 0.5


@dataclass(frozen=True)
class DomainClassifier:
    """Fitted model; ``weights`` has each ``feature``'s per-domain log-likelihoods (``log_chances``)."""

    domains: tuple[str, ...]
    weights: DataFrame

    def posteriors(self, docs: DataFrame) -> DataFrame:
        """Return ``n_tokens``, ``n_rows`` and ``posteriors`` for each ``doc`` (a ``document_key``).

        Tokens are words. Naive Bayes assumes they are independent and is therefore overconfident,
        so log odds are divided by the square root of the token count to keep soft posteriors for
        mixed-domain texts. Priors are uniform, so a text with no words gets uniform posteriors.
        """
        tokens = docs.select(document_key().alias("doc"), "text").select(
            "doc.*",
            F.posexplode_outer(words(text_or_empty())).alias("position", "word"),
        )
        join_condition = F.when(
            F.col("word").isNotNull(), _hashed_word_feature()
        ) == F.col("feature")
        log_prob_cols = [f"log_chance_{i}" for i in range(len(self.domains))]
        weights = self.weights.select(
            "feature",
            *(
                F.col("log_chances")[i].alias(name)
                for i, name in enumerate(log_prob_cols)
            ),
        )
        doc_totals = (
            tokens.join(F.broadcast(weights), join_condition, "left")
            .groupBy("id", "text_hash")
            .agg(
                F.count("word").alias("n_words"),
                F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("n_rows"),
                *(F.sum(name).alias(name) for name in log_prob_cols),
            )
            .withColumn("n_tokens", F.expr("n_words div n_rows"))
        )
        temperature = F.col("n_rows") * F.sqrt(F.greatest("n_tokens", F.lit(1)))
        logits = F.array(
            *(F.coalesce(name, F.lit(0.0)) / temperature for name in log_prob_cols)
        )
        doc_key = F.struct("id", "text_hash").alias("doc")
        return doc_totals.select(
            doc_key, "n_tokens", "n_rows", _softmax(logits).alias("posteriors")
        )


def train_domain_classifier(examples: DataFrame) -> DomainClassifier:
    """Train a classifier on labelled examples with ``text`` and ``domain`` columns.

    Examples with a null domain or no words are ignored. If none remain, the model has no domains.
    """
    labelled = examples.where("domain IS NOT NULL")
    tokens = labelled.select("domain", F.explode(words(text_or_empty())).alias("word"))
    counts = materialize(
        tokens.groupBy("domain", _hashed_word_feature().alias("feature")).count()
    )
    domain_totals = sorted(counts.groupBy("domain").sum("count").take(MAX_DOMAINS + 1))
    if len(domain_totals) > MAX_DOMAINS:
        raise ValueError(f"the examples name more than {MAX_DOMAINS} domains")

    def smoothed_log_prob(domain: str, total: int) -> Column:
        feature_count = F.sum(
            F.when(F.col("domain") == domain, F.col("count")).otherwise(0)
        )
        return F.log((feature_count + SMOOTHING) / (total + SMOOTHING * NUM_FEATURES))

    log_probs = F.array(*(smoothed_log_prob(*row) for row in domain_totals)).cast(
        "array<double>"
    )
    weights = materialize(counts.groupBy("feature").agg(log_probs.alias("log_chances")))
    release(counts)
    return DomainClassifier(tuple(domain for domain, _ in domain_totals), weights)


def _hashed_word_feature() -> Column:
    return hash_bucket(NUM_FEATURES, "word")


def _softmax(logits: Column) -> Column:
    def normalize(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        return F.transform(values, lambda x: x / total)

    exp_logits = evaluate_once(
        logits.cast("array<double>"),
        lambda row: F.transform(row, lambda logit: F.exp(logit - F.array_max(row))),
    )
    return evaluate_once(exp_logits, normalize)
