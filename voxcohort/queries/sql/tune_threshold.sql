WITH {curve_points},
{tuned}
SELECT * FROM tuned
