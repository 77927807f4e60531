SELECT subject_id, coalesce(earlier.present, false) AS in_baseline, coalesce(later.present, false) AS in_followup
FROM (SELECT DISTINCT subject_id, true AS present FROM baseline_wave) AS earlier
FULL JOIN (SELECT DISTINCT subject_id, true AS present FROM followup_wave) AS later USING (subject_id)
WHERE subject_id IS NOT NULL
