-- uses: batch_cohorts AS to_rank, ranking_areas
SELECT cohort AS batch_id, positives, average_precision, pr_auc FROM ranking_areas
