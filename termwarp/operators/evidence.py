"""Explain k-NN predictions by the terms a document shares with its neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwarp.functions.voting import majority_vote
from termwarp.operators.neighbors import explode_neighbors
from termwarp.operators.vocabulary import Vocabulary
from termwarp.plans.joins import lookup
from termwarp.plans.ranking import top_n_per_group


def explain_predictions(
    search_results: DataFrame,
    examples: DataFrame,
    vocabulary: Vocabulary,
    limit: int = 5,
) -> DataFrame:
    """Return the top terms supporting each prediction. ``search_results`` must include ``codes``.

    ``supporting`` counts the neighbours in the predicted class that share a term with the document,
    and ``opposing`` counts those in other classes. ``weight`` is their difference times the term's
    inverse document frequency (IDF). Only terms with a positive weight are ranked.
    """
    predictions = search_results.withColumn(
        "predicted", majority_vote(F.col("neighbors.label"))
    )
    neighbors = explode_neighbors(predictions).where("distance < 1 AND size(codes) > 0")
    neighbor_codes = examples.selectExpr("id AS neighbor_id", "codes AS neighbor_codes")
    is_supporting = F.expr("neighbor_label = predicted")
    margin = F.expr("supporting - opposing")
    shared_terms = (
        lookup(neighbors, neighbor_codes, ["neighbor_id"])
        .withColumn("code", F.explode(F.array_intersect("codes", "neighbor_codes")))
        .groupBy("id", "predicted", "code")
        .agg(
            F.count_if(is_supporting).alias("supporting"),
            F.count_if(~is_supporting).alias("opposing"),
        )
        .where(margin > 0)
    )
    weighted = vocabulary.decode(shared_terms).withColumn(
        "weight", margin * vocabulary.rarity()
    )
    sort_order = [F.rint(F.col("weight") * 1e9).desc(), "term"]
    return top_n_per_group(weighted.drop("documents"), ["id"], sort_order, limit)
