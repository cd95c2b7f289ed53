"""A dataset of nine movies and twelve ratings, small enough to verify results by hand."""

# All titles are fictional.
MOVIES = [
    (1, "Harbor Lights (1995)", "Action|Comedy|Drama"),
    (2, "Long Road, The (1995)", "Action|Drama"),
    (3, "Night Signal (Signal de nuit) (2001)", "Action|Comedy|Drama|Sci-Fi"),
    (4, "Paper Kites (2010) ", "Comedy"),
    (5, 'The "Untitled" Reel', "(no genres listed)"),
    (6, "Quiet Orbit (2007-)", "Sci-Fi"),
    (7, "Never Screened (2001)", "Action|Comedy|Drama"),
    (8, "Six Ways (1984)", "Action|Comedy|Drama|Horror|Romance|Sci-Fi"),
    (9, "Harbor Lights (1995)", "Action|Comedy|Drama"),
]

RATINGS = [
    (1, 1, 4.0, 1000),
    (1, 2, 3.0, 1001),
    (1, 4, 5.0, 1002),
    (2, 1, 4.0, 1003),
    (2, 2, 3.5, 1004),
    (2, 3, 5.0, 1005),
    (3, 8, 2.0, 1006),
    (4, 5, 1.0, 1007),
    (4, 6, 2.5, 1008),
    (5, 1, 0.5, 1009),
    (5, 3, 4.0, 1010),
    (5, 9, 3.0, 1011),
]
