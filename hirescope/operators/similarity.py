"""Near-duplicate descriptions (MinHash LSH) and repost chains (connected components).

Both work on keys instead of pairs wherever they can: postings with the same shingle set are one
class before any banding, so a description repeated thousands of times costs one signature, and
chains are found by propagating the least posting URL along posting-key edges, never by pairing
the members of a group. Only the final output pairs are ever materialised.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.text import WS_RUN, strip
from hirescope.llm.tables import staged
from hirescope.operators.reports import company_name_key


def shingles(text: Column, k: int = 5) -> Column:
    """Distinct runs of k consecutive lower-cased words (Unicode white space splits words);
    NULL for NULL text or fewer than k words."""
    words = F.filter(F.split(F.lower(text), WS_RUN), lambda w: w != "")

    def grams(w):
        return F.array_distinct(F.transform(F.sequence(F.lit(1), F.size(w) - k + 1),
                                            lambda i: F.array_join(F.slice(w, i, k), " ")))
    # One reference to `text`: a one-element array is filtered and mapped instead of a CASE.
    return F.get(F.transform(F.filter(F.array(words), lambda w: F.size(w) >= k), grams), 0)


def near_duplicate_pairs(docs: DataFrame, threshold: float = 0.8, bands: int = 12, rows: int = 5) -> DataFrame:
    """Pairs (job_url_a < job_url_b) of postings whose shingle sets have Jaccard >= threshold.

    `docs` holds job_url and `sh` (shingle array). With 12 bands of 5 hashes a pair at Jaccard 0.9
    becomes a candidate with probability above 0.999, at 0.8 above 0.97; every candidate is then
    verified with its exact Jaccard similarity, so no pair below the threshold is reported.

    Shingles are several times longer than the text they come from, so only their 64-bit hashes are
    stored, once, and only the sets of candidates are compared.
    """
    def least(i):
        return F.array_min(F.transform("sh", lambda s: F.xxhash64(s, F.lit(i))))

    hashes = F.array_sort(F.transform("sh", lambda s: F.xxhash64(s)))
    buckets = F.array(*[F.xxhash64(*[least(b * rows + r) for r in range(rows)]) for b in range(bands)])
    stored = staged(docs.select("job_url", hashes.alias("hashes"), buckets.alias("buckets"))
                    .withColumn("set_key", F.unhex(F.md5(F.array_join(F.col("hashes").cast("array<string>"), ",")))), "shingles")
    sets = stored.filter(F.col("set_key").isNotNull())
    classes = sets.groupBy("set_key").agg(F.min("job_url").alias("rep"), F.first("buckets").alias("buckets"))
    band_rows = classes.select("set_key", "rep", F.posexplode("buckets").alias("band", "bucket"))
    left, right = band_rows.alias("l"), band_rows.alias("r")
    # Written first, so that Spark knows how few candidates there are before it moves any set to them.
    cand = staged(left.join(right, (F.col("l.band") == F.col("r.band")) & (F.col("l.bucket") == F.col("r.bucket"))
                            & (F.col("l.set_key") < F.col("r.set_key")))
                  .select(F.col("l.set_key").alias("ka"), F.col("r.set_key").alias("kb"),
                          F.col("l.rep").alias("ra"), F.col("r.rep").alias("rb")).distinct(), "candidates")
    sa, sb = (sets.select(F.col("job_url").alias(rep), F.col("hashes").alias(name)) for rep, name in (("ra", "sa"), ("rb", "sb")))
    shared = F.size(F.array_intersect("sa", "sb"))
    jac = (shared / (F.size("sa") + F.size("sb") - shared)).cast("double")
    similar = (cand.join(sa, "ra").join(sb, "rb").select("ka", "kb", jac.alias("jaccard"))
               .filter(F.col("jaccard") >= threshold))
    members = sets.select("set_key", "job_url")
    same = members.alias("x").join(members.alias("y"), (F.col("x.set_key") == F.col("y.set_key"))
                                   & (F.col("x.job_url") < F.col("y.job_url"))) \
        .select(F.col("x.job_url").alias("u"), F.col("y.job_url").alias("v"), F.lit(1.0).alias("jaccard"))
    across = (similar.join(members.withColumnRenamed("set_key", "ka").withColumnRenamed("job_url", "u"), "ka")
              .join(members.withColumnRenamed("set_key", "kb").withColumnRenamed("job_url", "v"), "kb")
              .select("u", "v", "jaccard"))
    pairs = same.unionByName(across)
    return pairs.select(F.least("u", "v").alias("job_url_a"), F.greatest("u", "v").alias("job_url_b"), "jaccard")


def repost_keys(jobs: DataFrame, description: Column) -> DataFrame:
    """Edges (job_url, key): a description key and a company-title-location key per posting."""
    title = strip(F.lower(F.col("job_title")))
    triple = F.when(F.col("company").isNotNull() & F.col("job_title").isNotNull() & F.col("location_clean").isNotNull(),
                    F.to_json(F.array(company_name_key(F.col("company")), title, F.col("location_clean"))))
    keys = jobs.select("job_url", F.array(
        F.when(description.isNotNull(), F.concat(F.lit("d:"), F.sha2(description, 256))),
        F.when(triple.isNotNull(), F.concat(F.lit("t:"), F.sha2(triple, 256)))).alias("ks"))
    return keys.select("job_url", F.explode("ks").alias("key")).filter(F.col("key").isNotNull())


def connected_components(nodes: DataFrame, edges: DataFrame, checkpoint_every: int = 2) -> DataFrame:
    """Least job_url of each connected component over posting-key edges.

    Each round moves the least label from postings to keys and back, then lets every posting take
    the label of its label (pointer jumping), which halves path lengths, so a chain of length d
    settles in about log d rounds. It stops when no label changes; lineage is cut with a reliable
    checkpoint every few rounds.
    """
    labels = nodes.select("job_url", F.col("job_url").alias("label"))
    for round_no in count(1):
        key_label = edges.join(labels, "job_url").groupBy("key").agg(F.min("label").alias("label"))
        pulled = edges.join(key_label, "key").groupBy("job_url").agg(F.min("label").alias("pulled"))
        stepped = (labels.join(pulled, "job_url", "left")
                   .select("job_url", F.least("label", F.coalesce("pulled", "label")).alias("label")))
        parent = stepped.select(F.col("job_url").alias("label"), F.col("label").alias("grand"))
        new = (stepped.join(parent, "label", "left")
               .select("job_url", F.least("label", F.coalesce("grand", "label")).alias("label")))
        if round_no % checkpoint_every == 0:
            new = new.checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "old"), "job_url") \
            .filter(F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            return labels


def repost_chains(jobs: DataFrame, description: Column) -> DataFrame:
    """Chains of reposts: connected components of postings linked by an equal cleaned description
    or an equal (company key, title, location); chain_id is the least job_url of the chain."""
    # Edges are materialised once, so the rounds below do not re-derive them from the records.
    edges = repost_keys(jobs, description).checkpoint()
    nodes = jobs.select("job_url").checkpoint()
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("chain_size"))
    return labels.join(sizes, "label").select("job_url", F.col("label").alias("chain_id"), "chain_size")
