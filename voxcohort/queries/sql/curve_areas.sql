WITH {curve_points},
{areas}
SELECT * FROM areas
