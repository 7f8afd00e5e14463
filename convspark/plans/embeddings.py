"""Embedding jobs over the sample table and the exported embedding tables:
lookups, multi-hot pooling, history event vectors and their pooling, target
attention, crosses and a content fingerprint; plus the dense and vocabulary
transforms fitted on the training split."""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from convspark.functions import ids, time, vectors
from convspark.manifest import DEFAULT_MASK_THRESHOLD, DEFAULT_MAX_LENS, Domain, is_masked
from convspark.operators import embeddings as emb
from convspark.operators import features as feat
from convspark.operators import fitted, splits
from convspark.plans import common
from convspark.plans.audits import INFER_TRUNCATION_POLICY_SQL, VALID_BLOCKS_SQL

ROW_POS = "row_pos"
# the 63 time-bucket edges in seconds, as a SQL list
_EDGES = "[" + ", ".join(str(e) for e in time.TIME_BUCKET_EDGES) + "]"


def _table(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.read_table(spark, data_dir, common.EMBEDDINGS)


def lookup_embeddings(spark: SparkSession, data_dir: str, threshold: int = DEFAULT_MASK_THRESHOLD) -> DataFrame:
    """Vectors of the cleaned, clipped item id (item_int_feats_7) and of the hour of day."""
    m = common.manifest(spark, data_dir)
    item = m.by_column("item_int_feats_7")
    rows = common.samples(spark, data_dir, [item.column, "timestamp"])
    keyed = rows.select(
        ROW_POS,
        (ids.zero() if is_masked(item, threshold) else feat.clipped(rows, item)).alias("_item"),
        time.hour_of_day(F.col("timestamp")).cast("long").alias("_hour"),
    )
    table = _table(spark, data_dir)
    with_item = emb.lookup(keyed, "_item", table, item.column, "item_vec", padding_id=0)
    with_hour = emb.lookup(with_item, "_hour", table, "hour_of_day", "hour_vec", padding_id=None)
    return with_hour.select(ROW_POS, "item_vec", "hour_vec")


# item ids cleaned and clipped (zeros when the feature is masked); hour 0 is a real key
LOOKUP_EMBEDDINGS_SQL = """
WITH v AS (SELECT coalesce((SELECT vocab FROM feature_manifest WHERE family = 'item_int' AND fid = 7), 0) AS vocab),
r AS (SELECT row_number() OVER () - 1 AS row_pos, greatest(coalesce(item_int_feats_7, 0), 0) AS id,
             ("timestamp" % 86400) // 3600 AS hour FROM impressions),
k AS (SELECT row_pos, CASE WHEN vocab <= 0 OR vocab > 1000000 OR id >= vocab THEN 0 ELSE id END AS id, hour FROM r, v)
SELECT k.row_pos,
       coalesce(e.vector, [0, 0, 0, 0, 0, 0, 0, 0]::FLOAT[]) AS item_vec,
       coalesce(h.vector, [0, 0, 0, 0, 0, 0, 0, 0]::FLOAT[]) AS hour_vec
FROM k
LEFT JOIN embedding_vectors e ON e.feature = 'item_int_feats_7' AND e.id = k.id AND k.id <> 0
LEFT JOIN embedding_vectors h ON h.feature = 'hour_of_day' AND h.id = k.hour
"""


def _padded(rows: DataFrame, m, column: str) -> F.Column:
    f = m.by_column(column)
    return ids.clip_id_list(ids.pad_multi_hot(F.col(column), f.dim or 1), f.vocab)


def pool_multi_hot(spark: SparkSession, data_dir: str, column: str = "item_int_feats_11") -> DataFrame:
    """Mean vector over the non-zero ids of a padded, clipped multi-hot list."""
    m = common.manifest(spark, data_dir)
    rows = common.samples(spark, data_dir, [column])
    prepared = rows.select(ROW_POS, _padded(rows, m, column).alias(column))
    return emb.pool_ids(prepared, [(column, column, "pooled")], _table(spark, data_dir))


# ids padded to the declared width, cleaned and clipped; each non-zero id adds its vector (zeros when
# it has none) and the mean is taken per vector position
POOL_MULTI_HOT_SQL = """
WITH v AS (SELECT coalesce(dim, 1) AS dim, coalesce(vocab, 0) AS vocab FROM feature_manifest WHERE family = 'item_int' AND fid = 11),
r AS (SELECT row_number() OVER () - 1 AS row_pos, coalesce(item_int_feats_11, []::BIGINT[]) AS l FROM impressions),
ids AS (SELECT r.row_pos, unnest(list_transform(list_resize(r.l[1:v.dim], v.dim, 0),
                                  lambda x: CASE WHEN coalesce(x, 0) <= 0 OR x >= v.vocab THEN 0 ELSE x END)) AS id
        FROM r, v),
vec AS (SELECT ids.row_pos, coalesce(e.vector, [0, 0, 0, 0, 0, 0, 0, 0]::FLOAT[]) AS vector
        FROM ids LEFT JOIN embedding_vectors e ON e.feature = 'item_int_feats_11' AND e.id = ids.id WHERE ids.id > 0),
el AS (SELECT row_pos, unnest(range(8)) AS k, unnest(vector) AS x FROM vec),
m AS (SELECT row_pos, k, avg(x) AS x FROM el GROUP BY row_pos, k),
p AS (SELECT row_pos, list(x::FLOAT ORDER BY k) AS pooled FROM m GROUP BY row_pos)
SELECT r.row_pos, coalesce(p.pooled, [0, 0, 0, 0, 0, 0, 0, 0]::FLOAT[]) AS pooled FROM r LEFT JOIN p USING (row_pos)
"""


def cross_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element-wise product of the pooled user-interest (user_int_feats_15) and item-tag (item_int_feats_11) vectors."""
    m = common.manifest(spark, data_dir)
    u, v = "user_int_feats_15", "item_int_feats_11"
    rows = common.samples(spark, data_dir, [u, v])
    prepared = rows.select(ROW_POS, _padded(rows, m, u).alias(u), _padded(rows, m, v).alias(v))
    pooled = emb.pool_ids(prepared, [(u, u, "_u"), (v, v, "_v")], _table(spark, data_dir))
    return pooled.select(ROW_POS, emb.cross(F.col("_u"), F.col("_v")).alias("cross"))


def _events(
    spark: SparkSession, data_dir: str, domain: str = "seq_d", carry_item: bool = False, time_weights: Sequence[float] = ()
) -> DataFrame:
    """Event vectors of one domain: those of all its side features, each plus the vector of the event's time."""
    m = common.manifest(spark, data_dir)
    d = m.domain(domain)
    max_len = DEFAULT_MAX_LENS[domain]
    policy = common.policies(spark, data_dir, m)[domain]
    cols = d.side_columns + ([d.time_column] if d.time else []) + ["timestamp"]
    extra = ["item_int_feats_7"] if carry_item else []
    rows = common.samples(spark, data_dir, cols + extra)
    ts = F.col("timestamp")
    prepared = rows.select(
        ROW_POS,
        *extra,
        feat.side_matrix(d, max_len, policy, threshold=None).alias("_sides"),
        F.transform(
            feat.cut_times(d, max_len, policy), lambda t: time.log_time_delta(ts, t) if time_weights else time.time_bucket(ts, t)
        ).alias("_times"),
        feat.side_length(d, max_len).alias("_len"),
    )
    if carry_item:
        item = m.by_column("item_int_feats_7")
        prepared = prepared.withColumn("_item", feat.clipped(rows, item)).drop(*extra)
    for i, side in enumerate(d.sides):
        prepared = prepared.withColumn(f"_side_{side.fid}", F.get("_sides", F.lit(i)))
    return emb.embed_events(
        prepared, [(f"_side_{s.fid}", s.column) for s in d.sides], "_times", "_len", _table(spark, data_dir),
        None if time_weights else f"{domain}_time_bucket",
        carry=["_item"] if carry_item else [],
        time_weights=time_weights,
    )


def embed_sequence(
    spark: SparkSession, data_dir: str, domain: str = "seq_d", time_weights: Sequence[float] = ()
) -> DataFrame:
    """Per kept history event of a domain: its side features' vectors one after the other, each plus the vector of its time bucket.

    With ``time_weights``, one for each vector position, the time's vector is these weights times the event's log time delta.
    """
    return _events(spark, data_dir, domain, time_weights=time_weights).select(ROW_POS, "events")


def pool_sequence(spark: SparkSession, data_dir: str, domain: str = "seq_d") -> DataFrame:
    """Mean event vector of each row's kept history (zero-id events count)."""
    width = emb.WIDTH * len(common.manifest(spark, data_dir).domain(domain).sides)
    return _events(spark, data_dir, domain).select(ROW_POS, emb.pool_events(F.col("events"), width).alias("pooled"))


USER_TOKENS = 5
ITEM_TOKENS = 2


def encode_samples(spark: SparkSession, data_dir: str, threshold: int = DEFAULT_MASK_THRESHOLD) -> DataFrame:
    """Every sample as vectors for a model: user and item features in equal chunks, and the mean event of each history.

    A feature gives its id's vector, or the mean over the ids of its list; those of a family follow one another by feature id
    and are cut into ``USER_TOKENS`` or ``ITEM_TOKENS`` chunks. A history gives the mean of its event vectors as
    ``embed_sequence`` makes them. All ids of a row are looked up in one join; masked features and unknown ids give zeros.
    """
    m = common.manifest(spark, data_dir)
    policies = common.policies(spark, data_dir, m)
    rows = common.samples(spark, data_dir, ["timestamp", *(f.column for f in m.int_features()), *(c for d in m.domains() for c in d.columns)])
    ts, entries, slots = F.col("timestamp"), [], {}

    def slot(name: str) -> int:
        return slots.setdefault(name, len(slots))

    def vector(name: str) -> Column:
        found = F.try_element_at("slots", F.lit(slots[name])) if name in slots else F.lit(None)
        return F.coalesce(found, vectors.zeros(emb.WIDTH))

    for f in m.int_features():
        if is_masked(f, threshold):
            continue
        listed = isinstance(rows.schema[f.column].dataType, ArrayType)
        kept = F.array(f.column) if not listed else F.slice(f.column, 1, f.dim) if f.dim else F.col(f.column)
        kept = F.filter(kept, lambda v: v > 0)
        known = F.coalesce(ids.clip_id_list(kept, f.vocab), ids.empty_long_array())
        entries.append(emb.weighted_ids(known, slot(f.column), f.column, F.size(F.filter(known, lambda v: v > 0))))
    for d in m.domains():
        longest, policy = DEFAULT_MAX_LENS[d.name], policies[d.name]
        length = feat.side_length(d, longest)
        matrix = feat.side_matrix(d, longest, policy, threshold)
        for i, side in enumerate(d.sides):
            entries.append(emb.weighted_ids(F.get(matrix, F.lit(i)), slot(side.column), side.column, length))
        buckets = F.transform(feat.cut_times(d, longest, policy), lambda t: time.time_bucket(ts, t))
        entries.append(emb.weighted_ids(F.slice(buckets, 1, length), slot(d.name), f"{d.name}_time_bucket", length))

    found = common.samples(spark, data_dir, ["timestamp"]).select(ROW_POS).join(
        emb.sum_slots(rows, entries, _table(spark, data_dir)), ROW_POS, "left"
    )

    def tokens(family: str, chunks: int) -> Column:
        flat = F.concat(F.array().cast("array<float>"), *(vector(f.column) for f in m.family(family)))
        return F.array(*feat.equal_chunks(flat, chunks, "float"))

    def history(d: Domain) -> Column:
        return F.concat(*(vectors.add(vector(side.column), vector(d.name)) for side in d.sides))

    return found.select(
        ROW_POS, tokens("user_int", USER_TOKENS).alias("user_tokens"), tokens("item_int", ITEM_TOKENS).alias("item_tokens"),
        *(history(d).alias(d.name) for d in m.domains()),
    )


# both lists pooled as in POOL_MULTI_HOT_SQL, then multiplied position by position
CROSS_FEATURES_SQL = """
WITH v AS (SELECT CASE family WHEN 'user_int' THEN 'user_int_feats_' ELSE 'item_int_feats_' END || fid AS feature,
                  coalesce(dim, 1) AS dim, coalesce(vocab, 0) AS vocab
           FROM feature_manifest WHERE (family = 'user_int' AND fid = 15) OR (family = 'item_int' AND fid = 11)),
r AS (SELECT row_number() OVER () - 1 AS row_pos, coalesce(user_int_feats_15, []::BIGINT[]) AS u,
             coalesce(item_int_feats_11, []::BIGINT[]) AS i FROM impressions),
lists AS (SELECT row_pos, 'user_int_feats_15' AS feature, u AS l FROM r
          UNION ALL SELECT row_pos, 'item_int_feats_11', i FROM r),
ids AS (SELECT lists.row_pos, lists.feature,
               unnest(list_transform(list_resize(lists.l[1:v.dim], v.dim, 0),
                                     lambda x: CASE WHEN coalesce(x, 0) <= 0 OR x >= v.vocab THEN 0 ELSE x END)) AS id
        FROM lists JOIN v USING (feature)),
vec AS (SELECT ids.row_pos, ids.feature, coalesce(e.vector, [0, 0, 0, 0, 0, 0, 0, 0]::FLOAT[]) AS vector
        FROM ids LEFT JOIN embedding_vectors e ON e.feature = ids.feature AND e.id = ids.id WHERE ids.id > 0),
el AS (SELECT row_pos, feature, unnest(range(8)) AS k, unnest(vector) AS x FROM vec),
m AS (SELECT row_pos, feature, k, avg(x)::FLOAT AS x FROM el GROUP BY row_pos, feature, k),
c AS (SELECT a.row_pos, a.k, (a.x * b.x)::FLOAT AS x FROM m a JOIN m b
      ON a.row_pos = b.row_pos AND a.k = b.k AND a.feature = 'user_int_feats_15' AND b.feature = 'item_int_feats_11'),
p AS (SELECT row_pos, list(x ORDER BY k) AS crossed FROM c GROUP BY row_pos)
SELECT r.row_pos, coalesce(p.crossed, [0, 0, 0, 0, 0, 0, 0, 0]::FLOAT[]) AS "cross" FROM r LEFT JOIN p USING (row_pos)
"""


# seq_d (side 25, time 26, length 512): each kept event is its side vector plus its time-bucket
# vector (id 0, bucket 0 or no row give zeros), one row per (row_pos, position i)
_SEQ_D_EVENTS_SQL = (
    """
WITH pol AS ("""
    + INFER_TRUNCATION_POLICY_SQL
    + """),
v AS (SELECT coalesce((SELECT vocab FROM feature_manifest WHERE family = 'seq' AND fid = 25), 0) AS v25,
             (SELECT policy FROM pol WHERE domain = 'seq_d') AS policy),
r AS (SELECT row_number() OVER () - 1 AS row_pos, "timestamp" AS ts, coalesce(domain_d_seq_25, []::BIGINT[]) AS a,
             coalesce(domain_d_seq_26, []::BIGINT[]) AS t FROM impressions),
c AS (SELECT row_pos, ts, v25,
             CASE WHEN policy = 'head' THEN a[1:512] ELSE a[greatest(len(a) - 511, 1):] END AS ka,
             CASE WHEN policy = 'head' THEN t[1:512] ELSE t[greatest(len(t) - 511, 1):] END AS kt
      FROM r, v),
p AS (SELECT row_pos, ts, v25, ka, kt, unnest(range(1, len(ka) + 1)) AS i FROM c),
ev AS (SELECT row_pos, i,
              CASE WHEN coalesce(ka[i], 0) <= 0 OR ka[i] >= v25 THEN 0 ELSE ka[i] END AS id,
              CASE WHEN coalesce(kt[i], 0) = 0 THEN 0
                   ELSE least(len(list_filter(""" + _EDGES + """, lambda e: e < greatest(ts - kt[i], 0))), 62) + 1 END AS bucket
       FROM p),
vec AS (SELECT ev.row_pos, ev.i,
               list_transform(range(8), lambda k: (coalesce(sv.vector[k + 1], 0)::FLOAT + coalesce(bv.vector[k + 1], 0)::FLOAT)::FLOAT) AS vector
        FROM ev
        LEFT JOIN embedding_vectors sv ON sv.feature = 'domain_d_seq_25' AND sv.id = ev.id AND ev.id <> 0
        LEFT JOIN embedding_vectors bv ON bv.feature = 'seq_d_time_bucket' AND bv.id = ev.bucket AND ev.bucket <> 0)"""
)

EMBED_SEQUENCE_SQL = (
    _SEQ_D_EVENTS_SQL
    + """,
seqs AS (SELECT row_pos, list(vector ORDER BY i) AS events FROM vec GROUP BY row_pos)
SELECT r.row_pos, coalesce(seqs.events, []::FLOAT[][]) AS events FROM r LEFT JOIN seqs USING (row_pos)
"""
)

# the mean of the event vectors above, zeros without events
POOL_SEQUENCE_SQL = (
    _SEQ_D_EVENTS_SQL
    + """,
el AS (SELECT row_pos, unnest(range(8)) AS k, unnest(vector) AS x FROM vec),
m AS (SELECT row_pos, k, avg(x)::FLOAT AS x FROM el GROUP BY row_pos, k),
pooled AS (SELECT row_pos, list(x ORDER BY k) AS pooled FROM m GROUP BY row_pos)
SELECT r.row_pos, coalesce(pooled.pooled, [0, 0, 0, 0, 0, 0, 0, 0]::FLOAT[]) AS pooled FROM r LEFT JOIN pooled USING (row_pos)
"""
)


# softmax over the dot products of each event vector with the target item's vector (cleaned, clipped
# item_int_feats_7; zeros for id 0 or no row), shifted by the row's largest score before exp
TARGET_ATTENTION_POOL_SQL = (
    _SEQ_D_EVENTS_SQL
    + """,
iv AS (SELECT coalesce((SELECT vocab FROM feature_manifest WHERE family = 'item_int' AND fid = 7), 0) AS vocab),
it AS (SELECT row_number() OVER () - 1 AS row_pos, greatest(coalesce(item_int_feats_7, 0), 0) AS id FROM impressions),
tk AS (SELECT row_pos, CASE WHEN vocab <= 0 OR id >= vocab THEN 0 ELSE id END AS id FROM it, iv),
tgt AS (SELECT tk.row_pos, coalesce(e.vector, [0, 0, 0, 0, 0, 0, 0, 0]::FLOAT[]) AS t
        FROM tk LEFT JOIN embedding_vectors e ON e.feature = 'item_int_feats_7' AND e.id = tk.id AND tk.id <> 0),
sc AS (SELECT vec.row_pos, vec.i, vec.vector,
              list_sum(list_transform(range(8), lambda k: tgt.t[k + 1]::DOUBLE * vec.vector[k + 1]::DOUBLE)) AS score
       FROM vec JOIN tgt USING (row_pos)),
wt AS (SELECT row_pos, vector, exp(score - max(score) OVER (PARTITION BY row_pos)) AS w FROM sc),
el AS (SELECT row_pos, w, unnest(range(8)) AS k, unnest(vector)::DOUBLE AS x FROM wt),
m AS (SELECT row_pos, k, (sum(w * x) / sum(w))::FLOAT AS x FROM el GROUP BY row_pos, k),
pooled AS (SELECT row_pos, list(x ORDER BY k) AS pooled FROM m GROUP BY row_pos)
SELECT r.row_pos, coalesce(pooled.pooled, [0, 0, 0, 0, 0, 0, 0, 0]::FLOAT[]) AS pooled FROM r LEFT JOIN pooled USING (row_pos)
"""
)


def target_attention_pool(
    spark: SparkSession, data_dir: str, domain: str = "seq_d", scorer: Callable[[Column, Column], Column] = vectors.dot
) -> DataFrame:
    """History pooled with softmax weights from ``scorer`` of the target item vector and each event, a dot product by default."""
    events = _events(spark, data_dir, domain, carry_item=True)
    with_target = emb.lookup(events, "_item", _table(spark, data_dir), "item_int_feats_7", "_target", padding_id=0)
    return with_target.select(ROW_POS, emb.attention_pool(F.col("events"), F.col("_target"), scorer=scorer).alias("pooled"))


def fingerprint_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table and parameter counts of the embedding tables, and an order-free content digest."""
    return emb.fingerprint(_table(spark, data_dir))


def _train_rows(spark: SparkSession, data_dir: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    rows = common.samples(spark, data_dir, ["timestamp"] + columns)
    split = splits.split_by_time(rows)
    attached = split.attach(rows)
    return rows, attached.filter(F.col("split") == "train")


def normalize_dense(spark: SparkSession, data_dir: str, column: str = "user_dense_feats_87") -> DataFrame:
    """Sign-preserving log and per-position standardisation of a dense list, fitted on train rows."""
    rows, train = _train_rows(spark, data_dir, [column])
    stats = fitted.fit_dense_stats(train, column)
    return rows.select(ROW_POS, fitted.normalize_dense(rows, column, stats).alias("normalized"))


def prune_vocab(spark: SparkSession, data_dir: str, column: str = "user_int_feats_3", top_n: int = 100) -> DataFrame:
    """Cleaned ids kept where among the ``top_n`` most frequent train ids, else 0."""
    rows, train = _train_rows(spark, data_dir, [column])

    def clean(df: DataFrame) -> DataFrame:
        return df.select(ROW_POS, F.coalesce(ids.clean_id(F.col(column)), ids.zero()).alias(column))

    kept = fitted.top_ids(clean(train), column, top_n)
    return fitted.prune_to(clean(rows), column, kept)


PRUNE_VOCAB_SQL = """
WITH r AS (SELECT row_number() OVER () - 1 AS row_pos, "timestamp" AS ts,
                  greatest(coalesce(user_int_feats_3, 0), 0)::BIGINT AS id FROM impressions),
b AS (SELECT row_pos // 1000 AS block_id, min(ts) AS min_ts FROM r GROUP BY 1),
n AS (SELECT count(*) AS n FROM b),
k AS (SELECT n, least(greatest(1, floor(n * 0.1)), n - 1) AS k FROM n),
s AS (SELECT block_id, row_number() OVER (ORDER BY min_ts, block_id) - 1 AS time_rank FROM b),
tb AS (SELECT block_id FROM s, k WHERE time_rank < n - k),
f AS (SELECT id, count(*) AS freq FROM r WHERE row_pos // 1000 IN (SELECT block_id FROM tb) AND id > 0 GROUP BY id),
kept AS (SELECT id FROM f ORDER BY freq DESC, id ASC LIMIT 100)
SELECT row_pos, CASE WHEN id IN (SELECT id FROM kept) THEN id ELSE 0 END::BIGINT AS pruned FROM r
"""


def embedding_drift_check(spark: SparkSession, data_dir: str, threshold: int = DEFAULT_MASK_THRESHOLD,
                          tolerance: float = 0.05) -> DataFrame:
    """Per user and item id feature: share of looked-up ids with no exported vector, in the
    samples and in the scoring requests, flagged when scoring misses clearly more."""
    m = common.manifest(spark, data_dir)
    features = [f for f in m.int_features() if not is_masked(f, threshold)]
    cols = [f.column for f in features]
    train = common.read_table(spark, data_dir, common.SAMPLES).select(*cols)
    evals = common.read_table(spark, data_dir, common.REQUESTS).select(*cols)
    return emb.embedding_coverage(train, evals, features, _table(spark, data_dir), tolerance)


# Each branch takes one feature's ids as a lookup sends them: the first dim ids of a list (or the
# scalar), kept where 0 < id < vocab; vocab and dim come from the manifest, a missing dim meaning 1.
EMBEDDING_DRIFT_CHECK_SQL = """
WITH m AS (
  SELECT CASE family WHEN 'user_int' THEN 'user_int_feats_' ELSE 'item_int_feats_' END || fid AS feature, vocab, dim
  FROM feature_manifest WHERE family IN ('user_int', 'item_int') AND vocab > 0 AND vocab <= 1000000),
raw AS (
  SELECT 'train' AS side, 'user_int_feats_1' AS feature, user_int_feats_1 AS id FROM impressions
  UNION ALL SELECT 'train', 'user_int_feats_3', user_int_feats_3 FROM impressions
  UNION ALL SELECT 'train', 'item_int_feats_5', item_int_feats_5 FROM impressions
  UNION ALL SELECT 'train', 'item_int_feats_7', item_int_feats_7 FROM impressions
  UNION ALL SELECT 'train', 'user_int_feats_15', unnest(user_int_feats_15[1:(SELECT coalesce(dim, 1) FROM m WHERE feature = 'user_int_feats_15')]) FROM impressions
  UNION ALL SELECT 'train', 'user_int_feats_62', unnest(user_int_feats_62[1:(SELECT coalesce(dim, 1) FROM m WHERE feature = 'user_int_feats_62')]) FROM impressions
  UNION ALL SELECT 'train', 'user_int_feats_66', unnest(user_int_feats_66[1:(SELECT coalesce(dim, 1) FROM m WHERE feature = 'user_int_feats_66')]) FROM impressions
  UNION ALL SELECT 'train', 'item_int_feats_11', unnest(item_int_feats_11[1:(SELECT coalesce(dim, 1) FROM m WHERE feature = 'item_int_feats_11')]) FROM impressions
  UNION ALL SELECT 'eval', 'user_int_feats_1', user_int_feats_1 FROM scoring_requests
  UNION ALL SELECT 'eval', 'user_int_feats_3', user_int_feats_3 FROM scoring_requests
  UNION ALL SELECT 'eval', 'item_int_feats_5', item_int_feats_5 FROM scoring_requests
  UNION ALL SELECT 'eval', 'item_int_feats_7', item_int_feats_7 FROM scoring_requests
  UNION ALL SELECT 'eval', 'user_int_feats_15', unnest(user_int_feats_15[1:(SELECT coalesce(dim, 1) FROM m WHERE feature = 'user_int_feats_15')]) FROM scoring_requests
  UNION ALL SELECT 'eval', 'user_int_feats_62', unnest(user_int_feats_62[1:(SELECT coalesce(dim, 1) FROM m WHERE feature = 'user_int_feats_62')]) FROM scoring_requests
  UNION ALL SELECT 'eval', 'user_int_feats_66', unnest(user_int_feats_66[1:(SELECT coalesce(dim, 1) FROM m WHERE feature = 'user_int_feats_66')]) FROM scoring_requests
  UNION ALL SELECT 'eval', 'item_int_feats_11', unnest(item_int_feats_11[1:(SELECT coalesce(dim, 1) FROM m WHERE feature = 'item_int_feats_11')]) FROM scoring_requests),
ids AS (
  SELECT r.side, r.feature, r.id,
         NOT EXISTS (SELECT 1 FROM embedding_vectors e WHERE e.feature = r.feature AND e.id = r.id) AS missing
  FROM raw r JOIN m ON m.feature = r.feature WHERE r.id > 0 AND r.id < m.vocab),
c AS (
  SELECT m.feature,
         (count(i.id) FILTER (WHERE i.side = 'train'))::BIGINT AS train_ids,
         (count(i.id) FILTER (WHERE i.side = 'train' AND i.missing))::BIGINT AS train_missing,
         (count(i.id) FILTER (WHERE i.side = 'eval'))::BIGINT AS eval_ids,
         (count(i.id) FILTER (WHERE i.side = 'eval' AND i.missing))::BIGINT AS eval_missing
  FROM m LEFT JOIN ids i ON i.feature = m.feature GROUP BY m.feature)
SELECT feature AS "column", train_ids, train_missing, eval_ids, eval_missing,
       train_missing / greatest(train_ids, 1)::DOUBLE AS train_missing_rate,
       eval_missing / greatest(eval_ids, 1)::DOUBLE AS eval_missing_rate,
       eval_missing / greatest(eval_ids, 1)::DOUBLE > train_missing / greatest(train_ids, 1)::DOUBLE + 0.05 AS drift
FROM c
"""


# per-position mean and sample deviation of sign(x) ln(1 + |x|) over train rows, keyed by position
NORMALIZE_DENSE_SQL = VALID_BLOCKS_SQL + """,
tr AS (SELECT r.user_dense_feats_87 AS l FROM r JOIN s ON r.row_pos // 1000 = s.block_id WHERE s.split = 'train'),
vals AS (SELECT unnest(range(len(l))) AS k, unnest(l)::DOUBLE AS x FROM tr),
st AS (SELECT k, avg(sign(x) * ln(1 + abs(x))) AS m, stddev_samp(sign(x) * ln(1 + abs(x))) AS sd
       FROM vals WHERE x IS NOT NULL AND NOT isnan(x) GROUP BY k),
mp AS (SELECT map_from_entries(list(struct_pack(k := k, v := struct_pack(m := m, sd := sd)))) AS mp FROM st)
SELECT r.row_pos,
       list_transform(r.user_dense_feats_87, lambda x, i:
         CASE WHEN x IS NULL THEN NULL
              WHEN isnan(x) THEN 'NaN'::DOUBLE
              WHEN mp[i - 1].sd IS NULL OR mp[i - 1].sd = 0 THEN 0.0
              ELSE (sign(x::DOUBLE) * ln(1 + abs(x::DOUBLE)) - mp[i - 1].m) / mp[i - 1].sd END) AS normalized
FROM r, mp
"""
