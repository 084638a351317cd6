"""A small, manually verified set of raw input files. The malformed lines are synthetic."""

from datetime import date

RATING_FILES = {
    "combined_data_1.txt": (
        "7,4,2005-01-01\n1:\n10,3,2005-09-06\n11,5,2005-09-07\n\n10,4,2005-09-06\n"
        "12,6,2005-09-08\n13,2,2005-02-30\n14,2,\n15,3\n16,3.0,2005-09-09\n"
        "x:\n17,4,2005-09-10\n2:\n10,1,2005-09-16\n"
    ),
    "combined_data_2.txt": "11,2,2005-10-01\r\n3:\r\n12,4,2005-11-01\r\n1:\r\n12,1,2005-11-11",
}
DELIVERY = {
    **RATING_FILES,
    "probe.txt": "2:\n11\n",
    "qualifying.txt": "3:\n11,2005-12-01\n99,2005-12-02\n9:\n10,2005-12-03\n2:\n12,2005-12-04\n",
    "movie_titles.csv": (
        b'1,1999,Plain Title\n2,NULL,No Year\n3,2001,One, Two, "Three"\n'
        b"4,2002,Caf\xe9\n5, 2003,Padded Year\n6,2004,\n"
    ),
}
CLEAN_RATINGS = [
    (1, 10, 3, date(2005, 9, 6)),
    (1, 11, 5, date(2005, 9, 7)),
    (1, 12, 1, date(2005, 11, 11)),
    (2, 10, 1, date(2005, 9, 16)),
    (2, 11, 2, date(2005, 10, 1)),
    (3, 12, 4, date(2005, 11, 1)),
]
TRAINING_MEAN = 2.8
