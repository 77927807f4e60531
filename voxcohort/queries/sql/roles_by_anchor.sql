WITH {roles}
SELECT rec_id, segment_no, start_s, end_s, cosine, role FROM roles
