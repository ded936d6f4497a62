"""Table-level operators: cleaning, counting, scoring, selection, sketches,
corpus analyses and data-quality reports. All are lazy DataFrame functions."""
