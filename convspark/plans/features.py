"""Per-row feature jobs over the sample table: labels, ids, flat vectors, groups,
history cutting and time encodings. Each is one projection over a pruned scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convspark.functions import ids, sequences, time
from convspark.manifest import DEFAULT_MASK_THRESHOLD, DEFAULT_MAX_LENS
from convspark.operators import features as feat
from convspark.plans import common
from convspark.plans.audits import INFER_TRUNCATION_POLICY_SQL

ROW_POS = "row_pos"


def derive_label(spark: SparkSession, data_dir: str, training: bool = True) -> DataFrame:
    """Binary conversion label per sample row (1 for label_type 2, else 0; 0 when scoring)."""
    rows = common.samples(spark, data_dir, ["label_type"])
    return rows.select(ROW_POS, feat.conversion_label(F.col("label_type"), training).alias("label"))


DERIVE_LABEL_SQL = """
SELECT row_number() OVER () - 1 AS row_pos,
       CASE WHEN label_type = 2 THEN 1 ELSE 0 END::INTEGER AS label
FROM impressions
"""


def derive_click_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary click label per sample row (1 for label_type 1, else 0)."""
    rows = common.samples(spark, data_dir, ["label_type"])
    return rows.select(ROW_POS, feat.click_label(F.col("label_type")).alias("click_label"))


DERIVE_CLICK_LABEL_SQL = """
SELECT row_number() OVER () - 1 AS row_pos,
       CASE WHEN label_type = 1 THEN 1 ELSE 0 END::INTEGER AS click_label
FROM impressions
"""


def clean_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned categorical ids (null and non-positive become 0) of three representative columns."""
    cols = ["user_int_feats_1", "user_int_feats_3", "item_int_feats_11"]
    rows = common.samples(spark, data_dir, cols)
    return rows.select(ROW_POS, *[feat.cleaned(rows, c).alias(c) for c in cols])


CLEAN_IDS_SQL = """
SELECT row_number() OVER () - 1 AS row_pos,
       greatest(coalesce(user_int_feats_1, 0), 0)::BIGINT AS user_int_feats_1,
       greatest(coalesce(user_int_feats_3, 0), 0)::BIGINT AS user_int_feats_3,
       list_transform(item_int_feats_11, lambda x: greatest(coalesce(x, 0), 0)::BIGINT) AS item_int_feats_11
FROM impressions
"""


def clip_vocab(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Ids clipped to their declared vocabulary, with the count of clipped values per row; ``strict`` fails on any such value."""
    m = common.manifest(spark, data_dir)
    cols = ["user_int_feats_1", "item_int_feats_7", "item_int_feats_11"]
    rows = common.samples(spark, data_dir, cols)
    fs = [m.by_column(c) for c in cols]
    n_oob = sum((feat.oob_count(rows, f) for f in fs), F.lit(0).cast("long"))
    if strict:
        n_oob = feat.none_out_of_vocab(n_oob)
    return rows.select(ROW_POS, *[feat.clipped(rows, f).alias(f.column) for f in fs], n_oob.alias("n_oob"))


CLIP_VOCAB_SQL = """
WITH v AS (SELECT
  coalesce((SELECT vocab FROM feature_manifest WHERE family = 'user_int' AND fid = 1), 0) AS v1,
  coalesce((SELECT vocab FROM feature_manifest WHERE family = 'item_int' AND fid = 7), 0) AS v7,
  coalesce((SELECT vocab FROM feature_manifest WHERE family = 'item_int' AND fid = 11), 0) AS v11),
r AS (SELECT row_number() OVER () - 1 AS row_pos,
             greatest(coalesce(user_int_feats_1, 0), 0)::BIGINT AS u1,
             greatest(coalesce(item_int_feats_7, 0), 0)::BIGINT AS i7,
             list_transform(item_int_feats_11, lambda x: greatest(coalesce(x, 0), 0)::BIGINT) AS i11
      FROM impressions)
SELECT row_pos,
       CASE WHEN v1 <= 0 OR u1 >= v1 THEN 0 ELSE u1 END::BIGINT AS user_int_feats_1,
       CASE WHEN v7 <= 0 OR i7 >= v7 THEN 0 ELSE i7 END::BIGINT AS item_int_feats_7,
       list_transform(i11, lambda x: CASE WHEN v11 <= 0 OR x >= v11 THEN 0 ELSE x END)::BIGINT[] AS item_int_feats_11,
       ((CASE WHEN v1 > 0 AND u1 >= v1 THEN 1 ELSE 0 END)
        + (CASE WHEN v7 > 0 AND i7 >= v7 THEN 1 ELSE 0 END)
        + coalesce(len(list_filter(i11, lambda x: v11 > 0 AND x >= v11)), 0))::BIGINT AS n_oob
FROM r, v
"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat user-int, item-int and user-dense vectors in manifest order."""
    m = common.manifest(spark, data_dir)
    cols = [f.column for f in m.family("user_int") + m.family("item_int") + m.family("user_dense")]
    rows = common.samples(spark, data_dir, cols)
    vecs = feat.assemble_features(rows, m)
    return rows.select(ROW_POS, *[c.alias(n) for n, c in vecs.items()])


# One row per (sample, id feature) with the feature's slots: a scalar as one slot, a list's first dim
# ids right-padded with 0; then cleaned and clipped with the manifest's vocabulary.
_INT_SCALARS = ("user_int_feats_1", "user_int_feats_3", "item_int_feats_5", "item_int_feats_7")
_INT_LISTS = ("user_int_feats_15", "user_int_feats_62", "user_int_feats_66", "item_int_feats_11")
_INT_SLOTS_SQL = (
    """
WITH m AS (SELECT CASE family WHEN 'user_int' THEN 'user_int_feats_' ELSE 'item_int_feats_' END || fid AS feature,
                  family, fid, coalesce(dim, 1) AS dim, coalesce(vocab, 0) AS vocab, ns_group
           FROM feature_manifest WHERE family IN ('user_int', 'item_int')),
r AS (SELECT row_number() OVER () - 1 AS row_pos, * FROM impressions),
slots AS (
  """
    + "\n  UNION ALL ".join(
        [f"SELECT row_pos, '{c}' AS feature, [{c}] AS l FROM r" for c in _INT_SCALARS]
        + [
            f"SELECT row_pos, '{c}', list_resize(coalesce({c}, []::BIGINT[])[1:(SELECT dim FROM m WHERE feature = '{c}')], "
            f"(SELECT dim FROM m WHERE feature = '{c}'), 0) FROM r"
            for c in _INT_LISTS
        ]
    )
    + """),
clipped AS (SELECT s.row_pos, m.family, m.fid, m.ns_group,
                   list_transform(s.l, lambda x: CASE WHEN coalesce(x, 0) <= 0 OR x >= m.vocab THEN 0 ELSE x END)::BIGINT[] AS l
            FROM slots s JOIN m USING (feature))"""
)

ASSEMBLE_FEATURES_SQL = (
    _INT_SLOTS_SQL
    + """,
f AS (SELECT row_pos, flatten(list(l ORDER BY fid) FILTER (WHERE family = 'user_int')) AS user_int,
             flatten(list(l ORDER BY fid) FILTER (WHERE family = 'item_int')) AS item_int
      FROM clipped GROUP BY row_pos),
d AS (SELECT coalesce((SELECT dim FROM feature_manifest WHERE family = 'user_dense' AND fid = 61), 1) AS d61,
             coalesce((SELECT dim FROM feature_manifest WHERE family = 'user_dense' AND fid = 87), 1) AS d87)
SELECT r.row_pos, f.user_int, f.item_int,
       list_transform(list_concat(list_resize(coalesce(r.user_dense_feats_61, []::FLOAT[])[1:d.d61], d.d61, 0.0::FLOAT),
                                  list_resize(coalesce(r.user_dense_feats_87, []::FLOAT[])[1:d.d87], d.d87, 0.0::FLOAT)),
                      lambda x: coalesce(x, 0.0::FLOAT)) AS user_dense
FROM r JOIN f USING (row_pos), d
"""
)

GROUP_FEATURES_SQL = (
    _INT_SLOTS_SQL
    + """,
g AS (SELECT row_pos, ns_group, flatten(list(l ORDER BY fid)) AS v FROM clipped WHERE ns_group IS NOT NULL GROUP BY row_pos, ns_group)
SELECT row_pos,
       first(v) FILTER (WHERE ns_group = 'user_profile') AS user_profile,
       first(v) FILTER (WHERE ns_group = 'user_interest') AS user_interest,
       first(v) FILTER (WHERE ns_group = 'item_core') AS item_core,
       first(v) FILTER (WHERE ns_group = 'item_tags') AS item_tags
FROM g GROUP BY row_pos
"""
)


def group_features(spark: SparkSession, data_dir: str, chunks: int | None = None) -> DataFrame:
    """Int features arranged into the manifest's named feature groups.

    With ``chunks``, all groups are joined and cut into that many columns of equal width instead: chunk_0, chunk_1, ...
    """
    m = common.manifest(spark, data_dir)
    rows = common.samples(spark, data_dir, [f.column for f in m.int_features()])
    groups = feat.group_features(rows, m)
    if chunks is not None:
        groups = {f"chunk_{i}": c for i, c in enumerate(feat.equal_chunks(F.concat(*groups.values()), chunks))}
    return rows.select(ROW_POS, *[c.alias(n) for n, c in groups.items()])


def mask_high_cardinality(spark: SparkSession, data_dir: str, threshold: int = DEFAULT_MASK_THRESHOLD) -> DataFrame:
    """Which id features are masked (empty vocabulary, or vocabulary above the threshold)."""
    mf = common.read_table(spark, data_dir, common.MANIFEST)
    name = (
        F.when(F.col("family") == "seq", F.concat_ws("_", F.col("prefix"), F.col("fid").cast("string")))
        .otherwise(F.concat_ws("_", F.concat(F.col("family"), F.lit("_feats")), F.col("fid").cast("string")))
    )
    vocab = F.coalesce(F.col("vocab").cast("long"), F.lit(0).cast("long"))
    return (
        mf.filter(F.col("family").isin("user_int", "item_int") | ((F.col("family") == "seq") & ~F.col("is_time")))
        .select(name.alias("column"), vocab.alias("vocab"))
        .dropDuplicates(["column"])
        .withColumn("masked", (F.col("vocab") <= 0) | (F.col("vocab") > F.lit(threshold)))
    )


MASK_HIGH_CARDINALITY_SQL = """
SELECT DISTINCT
       CASE WHEN family = 'seq' THEN prefix || '_' || fid ELSE family || '_feats_' || fid END AS "column",
       coalesce(vocab, 0)::BIGINT AS vocab,
       (coalesce(vocab, 0) <= 0 OR coalesce(vocab, 0) > 1000000) AS masked
FROM feature_manifest
WHERE family IN ('user_int', 'item_int') OR (family = 'seq' AND NOT is_time)
"""


def pad_multi_hot(spark: SparkSession, data_dir: str, column: str = "user_int_feats_15") -> DataFrame:
    """A multi-hot list fitted to its declared width, with its kept length."""
    m = common.manifest(spark, data_dir)
    dim = m.by_column(column).dim or 1
    rows = common.samples(spark, data_dir, [column])
    c = F.col(column)
    return rows.select(ROW_POS, ids.pad_multi_hot(c, dim).alias("padded"), ids.multi_hot_length(c, dim).alias("len"))


PAD_MULTI_HOT_SQL = """
SELECT row_number() OVER () - 1 AS row_pos,
       list_transform(list_slice(list_concat(coalesce(user_int_feats_15, []::BIGINT[]), list_resize([]::BIGINT[], 13, 0)), 1, 13),
                      lambda x: greatest(coalesce(x, 0), 0)::BIGINT) AS padded,
       least(coalesce(len(user_int_feats_15), 0), 13)::INTEGER AS len
FROM impressions
"""


def pad_dense(spark: SparkSession, data_dir: str, column: str = "user_dense_feats_61") -> DataFrame:
    """A dense float list fitted to its declared width."""
    m = common.manifest(spark, data_dir)
    dim = m.by_column(column).dim or 1
    rows = common.samples(spark, data_dir, [column])
    return rows.select(ROW_POS, ids.pad_dense(F.col(column), dim).alias("padded"))


PAD_DENSE_SQL = """
WITH d AS (SELECT coalesce(dim, 1) AS dim FROM feature_manifest WHERE family = 'user_dense' AND fid = 61)
SELECT row_number() OVER () - 1 AS row_pos,
       list_transform(
         list_resize(coalesce(user_dense_feats_61, []::FLOAT[])[1:(SELECT dim FROM d)], (SELECT dim FROM d), 0.0::FLOAT),
         lambda v: coalesce(v, 0.0::FLOAT)) AS padded
FROM impressions
"""


def truncate_sequence(spark: SparkSession, data_dir: str, column: str = "domain_a_seq_38", max_len: int = 256) -> DataFrame:
    """A history list cut from the head and from the tail, each padded to the maximum length."""
    rows = common.samples(spark, data_dir, [column])
    c = F.col(column)
    return rows.select(
        ROW_POS,
        sequences.truncate_sequence(c, max_len, "head").alias("head"),
        sequences.truncate_sequence(c, max_len, "tail").alias("tail"),
    )


TRUNCATE_SEQUENCE_SQL = """
WITH r AS (SELECT row_number() OVER () - 1 AS row_pos, coalesce(domain_a_seq_38, []::BIGINT[]) AS l FROM impressions)
SELECT row_pos,
       list_transform(list_resize(l[1:256], 256, 0), lambda v: coalesce(v, 0))::BIGINT[] AS head,
       list_transform(list_resize(l[greatest(len(l) - 255, 1):], 256, 0), lambda v: coalesce(v, 0))::BIGINT[] AS tail
FROM r
"""


def stack_sequence_domain(spark: SparkSession, data_dir: str, domain: str = "seq_a", max_len: int | None = None) -> DataFrame:
    """A domain's cut, cleaned and clipped side lists stacked as a matrix, with the domain length."""
    m = common.manifest(spark, data_dir)
    d = m.domain(domain)
    max_len = max_len or DEFAULT_MAX_LENS[domain]
    policy = common.policies(spark, data_dir, m)[domain]
    rows = common.samples(spark, data_dir, d.side_columns)
    return rows.select(
        ROW_POS,
        feat.side_matrix(d, max_len, policy, threshold=None).alias("matrix"),
        feat.side_length(d, max_len).alias("len"),
    )


# seq_a's side lists (38, 40), each cut at the policy's end, cleaned, clipped and padded to 256
STACK_SEQUENCE_DOMAIN_SQL = (
    """
WITH pol AS ("""
    + INFER_TRUNCATION_POLICY_SQL
    + """),
v AS (SELECT coalesce((SELECT vocab FROM feature_manifest WHERE family = 'seq' AND fid = 38), 0) AS v38,
             coalesce((SELECT vocab FROM feature_manifest WHERE family = 'seq' AND fid = 40), 0) AS v40,
             (SELECT policy FROM pol WHERE domain = 'seq_a') AS policy),
r AS (SELECT row_number() OVER () - 1 AS row_pos, coalesce(domain_a_seq_38, []::BIGINT[]) AS a,
             coalesce(domain_a_seq_40, []::BIGINT[]) AS b FROM impressions),
c AS (SELECT row_pos, v38, v40,
             CASE WHEN policy = 'head' THEN a[1:256] ELSE a[greatest(len(a) - 255, 1):] END AS ka,
             CASE WHEN policy = 'head' THEN b[1:256] ELSE b[greatest(len(b) - 255, 1):] END AS kb
      FROM r, v)
SELECT row_pos,
       [list_transform(list_resize(ka, 256, 0), lambda x: CASE WHEN coalesce(x, 0) <= 0 OR x >= v38 THEN 0 ELSE x END),
        list_transform(list_resize(kb, 256, 0), lambda x: CASE WHEN coalesce(x, 0) <= 0 OR x >= v40 THEN 0 ELSE x END)
       ]::BIGINT[][] AS matrix,
       greatest(len(ka), len(kb))::INTEGER AS len
FROM c
"""
)


def padding_mask(spark: SparkSession, data_dir: str, domain: str = "seq_a", max_len: int | None = None) -> DataFrame:
    """Which positions of a domain's stacked history are padding."""
    m = common.manifest(spark, data_dir)
    d = m.domain(domain)
    max_len = max_len or DEFAULT_MAX_LENS[domain]
    rows = common.samples(spark, data_dir, d.side_columns)
    return rows.select(ROW_POS, sequences.padding_mask(feat.side_length(d, max_len), max_len).alias("mask"))


# seq_a's side lists are domain_a_seq_38 and domain_a_seq_40 (39 is its time list)
PADDING_MASK_SQL = """
SELECT row_number() OVER () - 1 AS row_pos,
       list_transform(range(256), lambda i: i >= least(greatest(coalesce(len(domain_a_seq_38), 0),
                                                                coalesce(len(domain_a_seq_40), 0)), 256)) AS mask
FROM impressions
"""


def recent_k_events(spark: SparkSession, data_dir: str, column: str = "domain_a_seq_38", domain: str = "seq_a", k: int = 50) -> DataFrame:
    """The latest k events of a history list, by stored order, with their positions."""
    m = common.manifest(spark, data_dir)
    policy = common.policies(spark, data_dir, m)[domain]
    rows = common.samples(spark, data_dir, [column])
    c = F.col(column)
    with_pos = rows.select(ROW_POS, c, sequences.recent_positions(c, k, policy).alias("positions"))
    return with_pos.select(ROW_POS, sequences.gather(c, F.col("positions")).alias("item_ids"), "positions")


# the recent end comes from the policy vote over the whole table, as in the job
RECENT_K_EVENTS_SQL = (
    """
WITH pol AS ("""
    + INFER_TRUNCATION_POLICY_SQL
    + """),
r AS (SELECT row_number() OVER () - 1 AS row_pos, coalesce(domain_a_seq_38, []::BIGINT[]) AS l FROM impressions),
s AS (SELECT row_pos, l, least(len(l), 50) AS n, (SELECT policy FROM pol WHERE domain = 'seq_a') AS policy FROM r),
q AS (SELECT row_pos, l, CASE WHEN policy = 'head' THEN range(0, n) ELSE range(len(l) - n, len(l)) END AS positions FROM s)
SELECT row_pos, list_transform(positions, lambda p: coalesce(l[p + 1], 0))::BIGINT[] AS item_ids,
       positions::INTEGER[] AS positions
FROM q
"""
)


def event_age(spark: SparkSession, data_dir: str, column: str = "domain_a_seq_39") -> DataFrame:
    """Age in seconds of every stored history event (future events get 0)."""
    rows = common.samples(spark, data_dir, ["timestamp", column])
    return rows.select(ROW_POS, time.event_ages(F.col("timestamp"), F.col(column)).alias("ages"))


EVENT_AGE_SQL = """
SELECT row_number() OVER () - 1 AS row_pos,
       list_transform(coalesce(domain_a_seq_39, []::BIGINT[]), lambda t: greatest("timestamp" - coalesce(t, 0), 0)::BIGINT) AS ages
FROM impressions
"""


def time_bucket(spark: SparkSession, data_dir: str, column: str = "domain_a_seq_39") -> DataFrame:
    """Right-closed age bucket (1..63, 0 for no event) of every stored history event."""
    rows = common.samples(spark, data_dir, ["timestamp", column])
    return rows.select(ROW_POS, time.time_buckets(F.col("timestamp"), F.col(column)).alias("buckets"))


def _edges_sql() -> str:
    return "[" + ", ".join(str(e) for e in time.TIME_BUCKET_EDGES) + "]"


# counts the edges below each age directly, unlike the comparison tree of the job
TIME_BUCKET_SQL = f"""
SELECT row_number() OVER () - 1 AS row_pos,
       list_transform(coalesce(domain_a_seq_39, []::BIGINT[]), lambda t:
           CASE WHEN coalesce(t, 0) = 0 THEN 0
                ELSE least(len(list_filter({_edges_sql()}, lambda e: e < greatest("timestamp" - t, 0))), 62) + 1 END::INTEGER
       ) AS buckets
FROM impressions
"""


def log_time_delta(spark: SparkSession, data_dir: str, column: str = "domain_a_seq_39") -> DataFrame:
    """``ln(1 + age)`` of every stored history event, 0 for no event."""
    rows = common.samples(spark, data_dir, ["timestamp", column])
    return rows.select(ROW_POS, time.log_time_deltas(F.col("timestamp"), F.col(column)).alias("log_delta"))


LOG_TIME_DELTA_SQL = """
SELECT row_number() OVER () - 1 AS row_pos,
       list_transform(coalesce(domain_a_seq_39, []::BIGINT[]), lambda t: (CASE WHEN t IS NULL OR t = 0 THEN 0.0
                                                       ELSE ln(1 + greatest("timestamp" - t, 0)) END)::FLOAT) AS log_delta
FROM impressions
"""


def cyclical_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC hour of day and day of week (0 is Thursday) of each sample."""
    rows = common.samples(spark, data_dir, ["timestamp"])
    ts = F.col("timestamp")
    return rows.select(ROW_POS, time.hour_of_day(ts).alias("hour_of_day"), time.day_of_week(ts).alias("day_of_week"))


CYCLICAL_TIME_SQL = """
SELECT row_number() OVER () - 1 AS row_pos,
       floor((("timestamp" % 86400 + 86400) % 86400) / 3600)::INTEGER AS hour_of_day,
       ((floor("timestamp" / 86400)::BIGINT % 7 + 7) % 7)::INTEGER AS day_of_week
FROM impressions
"""


def featurize(spark: SparkSession, data_dir: str, training: bool = True) -> DataFrame:
    """The whole model-input conversion of every sample row, policy voted over the table."""
    m = common.manifest(spark, data_dir)
    pol = common.policies(spark, data_dir, m)
    rows = common.checked_samples(spark, data_dir, m, training=training)
    return feat.featurize(rows, m, pol, training=training)


# History domains of the sample table: (name, maximum length, side list fids, time list fid, column prefix)
_FEATURIZE_DOMAINS = (
    ("seq_a", 256, (38, 40), 39, "domain_a_seq"),
    ("seq_b", 256, (66, 68), 67, "domain_b_seq"),
    ("seq_c", 512, (28, 29), 27, "domain_c_seq"),
    ("seq_d", 512, (25,), 26, "domain_d_seq"),
)


def _cut_sql(column: str, domain: str, max_len: int) -> str:
    arr = f"coalesce({column}, []::BIGINT[])"
    return (f"CASE WHEN p_{domain} = 'head' THEN {arr}[1:{max_len}] "
            f"ELSE {arr}[greatest(len({arr}) - {max_len - 1}, 1):] END")


def _featurize_sql() -> str:
    settings = [f"(SELECT policy FROM pol WHERE domain = '{d}') AS p_{d}" for d, *_ in _FEATURIZE_DOMAINS]
    settings += [
        f"coalesce((SELECT vocab FROM feature_manifest WHERE family = 'seq' AND fid = {fid}), 0) AS v{fid}"
        for _, _, sides, _, _ in _FEATURIZE_DOMAINS for fid in sides
    ]
    cuts, outs = [], []
    for d, n, sides, tfid, prefix in _FEATURIZE_DOMAINS:
        for fid in (*sides, tfid):
            cuts.append(f"{_cut_sql(f'{prefix}_{fid}', d, n)} AS k{fid}")
        rows = [
            f"list_transform(list_resize(k{fid}, {n}, 0), lambda x: CASE WHEN coalesce(x, 0) <= 0 OR x >= v{fid} "
            f"OR v{fid} > 1000000 THEN 0 ELSE x END)"
            for fid in sides
        ]
        lens = ", ".join(f"len(k{fid})" for fid in sides)
        times = f"list_transform(list_resize(k{tfid}, {n}, 0), lambda x: coalesce(x, 0))"
        outs += [
            f"[{', '.join(rows)}]::BIGINT[][] AS {d}",
            f"least(greatest({lens}, 0), {n})::INTEGER AS {d}_len",
            f"list_transform({times}, lambda x: CASE WHEN x = 0 THEN 0 ELSE least(len(list_filter({_edges_sql()}, "
            f"lambda e: e < greatest(ts - x, 0))), 62) + 1 END)::INTEGER[] AS {d}_time_bucket",
            f"list_transform({times}, lambda x: (CASE WHEN x = 0 THEN 0.0 ELSE ln(1 + greatest(ts - x, 0)) END)::FLOAT) "
            f"AS {d}_log_delta",
        ]
    return (
        "WITH pol AS (" + INFER_TRUNCATION_POLICY_SQL + "),\nasm AS (" + ASSEMBLE_FEATURES_SQL + "),\n"
        + "vv AS (SELECT " + ",\n  ".join(settings) + "),\n"
        + "r AS (SELECT row_number() OVER () - 1 AS row_pos, * FROM impressions),\n"
        + "c AS (SELECT r.row_pos, r.label_type, r.\"timestamp\" AS ts, vv.*,\n  " + ",\n  ".join(cuts) + "\n  FROM r, vv)\n"
        + "SELECT c.row_pos, CASE WHEN c.label_type = 2 THEN 1 ELSE 0 END::INTEGER AS label,\n"
        + "  asm.user_int, asm.item_int, asm.user_dense,\n  " + ",\n  ".join(outs) + ",\n"
        + "  ((ts % 86400) // 3600)::INTEGER AS hour_of_day, ((ts // 86400) % 7)::INTEGER AS day_of_week\n"
        + "FROM c JOIN asm USING (row_pos)\n"
    )


# the whole conversion, put together from the pieces stated above: label, flat features, the
# policy-cut, cleaned, clipped and masked history matrices with their lengths, time encodings
FEATURIZE_SQL = _featurize_sql()
