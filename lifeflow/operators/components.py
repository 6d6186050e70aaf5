"""Connected components over shared attributes, without emitting pairs.

Entities (say customers) are linked when they share any attribute value (an
e-mail, an address).  Instead of joining entities with each other -- which
emits every pair inside a large group -- the graph is kept bipartite: entity
-- attribute value.  Labels then propagate by alternating two aggregations:

* each attribute value takes the smallest label of its entities;
* each entity takes the smallest label of its attribute values,

followed by pointer jumping (an entity takes its label's label), so long
chains converge in a logarithmic number of rounds.

Both steps are ``groupBy(...).agg(min)``, which Spark aggregates partially on
the map side, so a value shared by a third of all entities costs one partial
row per task.  The loop stops when no label changes.  Each round's labels
are checkpointed to the session's reliable checkpoint folder, so the lineage
stays one round long and a lost executor recomputes only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifeflow.session import work_root


def connected_components(edges: DataFrame, entity: str, value: str, max_rounds: int = 100) -> DataFrame:
    """Label every entity that appears in ``edges`` (entity, value) with the
    smallest entity id of its connected component.  Returns (entity, component).
    """
    work_root(edges.sparkSession)  # sets the checkpoint folder if none is set
    links = edges.select(F.col(entity).alias("e"), F.col(value).alias("v")).where(
        F.col("e").isNotNull() & F.col("v").isNotNull()).distinct()
    links = links.checkpoint()
    labels = links.select("e").distinct().withColumn("label", F.col("e")).checkpoint()
    for _ in range(max_rounds):
        value_labels = links.join(labels, "e").groupBy("v").agg(F.min("label").alias("vlabel"))
        proposed = links.join(value_labels, "v").groupBy("e").agg(F.min("vlabel").alias("new_label"))
        spread = (labels.join(proposed, "e", "left")
                  .select("e", F.least("label", F.coalesce("new_label", "label")).alias("label"),
                          (F.coalesce("new_label", "label") < F.col("label")).alias("changed")))
        # Pointer jumping: take the label of your label.  Labels only ever
        # point to a smaller id of the same component, so this stays correct
        # and halves long chains each round (a hot root is one row on the
        # right side, which adaptive execution replicates).
        parents = spread.select(F.col("e").alias("p"), F.col("label").alias("plabel"))
        updated = (spread.join(parents, F.col("label") == F.col("p"), "left")
                   .select("e", F.least("label", F.coalesce("plabel", "label")).alias("label"),
                           (F.col("changed") | (F.coalesce("plabel", "label") < F.col("label"))).alias("changed")))
        updated = updated.checkpoint()
        changed = updated.where("changed").limit(1).count()
        labels = updated.select("e", "label")
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    return labels.select(F.col("e").alias(entity), F.col("label").alias("component"))
