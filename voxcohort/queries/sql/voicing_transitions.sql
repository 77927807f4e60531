WITH {frames}
SELECT own.file_name, own.frame_no, CASE WHEN own.f0 > 0 THEN 'onset' ELSE 'offset' END AS kind,
    list_avg([own.energy_db, ahead.energy_db]) - list_avg([back.energy_db, two_back.energy_db]) AS energy_step_db,
    CASE WHEN own.f0 > 0 THEN own.f1 ELSE back.f1 END AS f1,
    CASE WHEN own.f0 > 0 THEN own.f2 ELSE back.f2 END AS f2
FROM frames AS own
JOIN frames AS back ON back.file_name = own.file_name AND back.frame_no = own.frame_no - 1
LEFT JOIN frames AS two_back ON two_back.file_name = own.file_name AND two_back.frame_no = own.frame_no - 2
LEFT JOIN frames AS ahead ON ahead.file_name = own.file_name AND ahead.frame_no = own.frame_no + 1
WHERE (own.f0 > 0) <> (back.f0 > 0)
