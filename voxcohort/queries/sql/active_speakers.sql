WITH {timeline}
SELECT * FROM timeline
