WITH {patient_segments}
SELECT rec_id, segment_no, cosine, coalesce(cosine >= 0.6, false) AS kept FROM patient_segments
