"""New customers in saved segments, on made-up baskets and on the small tables."""
from basketflow.plans import clusters

BASKETS = "customer_id long, cohort string, item string, quantity double"


def test_established_segments_stay(spark, small_dir, tmp_path):
    root = str(tmp_path)
    clusters.save_segments(spark, small_dir, "2024-10-01", root)
    first = clusters.segment_assign_job(spark, small_dir, model_root=root).collect()
    assert first and len({r.customer_id for r in first}) == len(first)
    assert sorted(first) == sorted(clusters.segment_assign_job(spark, small_dir, model_root=root).collect())
    assert all(len({(r.cluster_type, r.cluster_label) for r in first if (r.cohort, r.cluster) == key}) == 1 for key in {(r.cohort, r.cluster) for r in first})
