"""Edge-case rows for every table. All data, including the corrupted text, is synthetic."""

from reeltally.sources import schemas

MOVIE_ID_BASE = 5_000_000_000
USER_ID_BASE = 6_000_000_000
RECORD_ID_BASE = 7_000_000_000
MAX_LONG = 2**63 - 1
T = 1_700_000_000
LATER_TIMESTAMP = 1_730_000_000

MOVIES = [
    (MOVIE_ID_BASE + 1, None, None),
    (MOVIE_ID_BASE + 2, "", ""),
    (MOVIE_ID_BASE + 3, "  Twin   Piers Ferry (1990) ", "Drama|Drama|War|"),
    (MOVIE_ID_BASE + 4, "twin piers ferry (1990)", "|War|Drama"),
    (MOVIE_ID_BASE + 5, "Two Spaces (1990)  ", "drama| Drama|Drama|*"),
    (MOVIE_ID_BASE + 6, "Line\nBreak (1990)\n", "War|Western|Drama|😀|～"),
    (MOVIE_ID_BASE + 7, 'Back\\slash, "quoted\\" (0000)', "War|Western|Drama"),
    (MOVIE_ID_BASE + 8, "Wide (１９９０)", "(no genres listed)"),
    (MOVIE_ID_BASE + 9, "Tight(2020)", "War|Western|Drama"),
    (MOVIE_ID_BASE + 10, "Rated by Nobody Real (12345)", "War|Western|Drama"),
    (MOVIE_ID_BASE + 11, "😀 Carriage\rReturn", "It's|`odd`|a,b"),
    (MOVIE_ID_BASE + 12, "～ Unrated (2020)", "War|Western|Drama"),
    (0, "Movie Zero (1990)", "Drama"),
    (-3, " ", "||"),
    (MAX_LONG, "Last (9999)", "Western"),
]

RATINGS = [
    (None, None, None, None),
    (None, None, None, None),
    (USER_ID_BASE + 1, MOVIE_ID_BASE + 1, None, None),
    (USER_ID_BASE + 2, MOVIE_ID_BASE + 2, 3.3, 0),
    (USER_ID_BASE + 2, MOVIE_ID_BASE + 2, 3.4, -5),
    (USER_ID_BASE + 2, MOVIE_ID_BASE + 3, 4.0, T),
    (USER_ID_BASE + 2, MOVIE_ID_BASE + 3, 4.0, T),
    (USER_ID_BASE + 2, MOVIE_ID_BASE + 3, 4.0, T),
    (USER_ID_BASE + 2, MOVIE_ID_BASE + 3, 2.0, T),
    (USER_ID_BASE + 2, MOVIE_ID_BASE + 4, None, T + 1800),
    (USER_ID_BASE + 2, MOVIE_ID_BASE + 4, 5.0, None),
    (USER_ID_BASE + 2, None, 1.0, T + 3601),
    (USER_ID_BASE + 2, MOVIE_ID_BASE + 99, 1.0, T + 3602),
    (USER_ID_BASE + 3, MOVIE_ID_BASE + 3, 4.0, 1),
    (USER_ID_BASE + 3, MOVIE_ID_BASE + 3, 2.0, 4_102_444_800),
    (USER_ID_BASE + 3, MOVIE_ID_BASE + 4, 0.0, 4_102_444_801),
    (USER_ID_BASE + 3, MOVIE_ID_BASE + 5, -1.0, MAX_LONG),
    (USER_ID_BASE + 3, MOVIE_ID_BASE + 5, -1.5, -MAX_LONG - 1),
    (USER_ID_BASE + 4, MOVIE_ID_BASE + 6, 10.0, T),
    (USER_ID_BASE + 4, MOVIE_ID_BASE + 7, -1.0, T),
    (USER_ID_BASE + 4, MOVIE_ID_BASE + 9, 3.25, LATER_TIMESTAMP),
    (USER_ID_BASE + 4, MOVIE_ID_BASE + 7, 3.0, LATER_TIMESTAMP),
    (USER_ID_BASE + 5, MOVIE_ID_BASE + 11, 3.0, LATER_TIMESTAMP),
    (USER_ID_BASE + 5, 0, 3.0, LATER_TIMESTAMP),
    (USER_ID_BASE + 5, -3, 3.0, LATER_TIMESTAMP),
    (USER_ID_BASE + 6, MOVIE_ID_BASE + 99, 3.0, T),
    (MAX_LONG, MAX_LONG, 0.5, T),
    (0, MOVIE_ID_BASE + 10, 5.0, T),
    (-1, MOVIE_ID_BASE + 10, 4.0, T),
    (None, MOVIE_ID_BASE + 10, None, T),
]

RATING_UPDATES = [
    (None, None, None, None),
    (USER_ID_BASE + 1, MOVIE_ID_BASE + 1, None, None),
    (USER_ID_BASE + 1, MOVIE_ID_BASE + 8, 2.0, LATER_TIMESTAMP),
    (USER_ID_BASE + 2, MOVIE_ID_BASE + 3, 4.5, T),
    (USER_ID_BASE + 2, MOVIE_ID_BASE + 4, 5.0, T),
    (USER_ID_BASE + 2, MOVIE_ID_BASE + 2, None, 1),
    (USER_ID_BASE + 4, MOVIE_ID_BASE + 9, 3.25, LATER_TIMESTAMP),
    (USER_ID_BASE + 7, MOVIE_ID_BASE + 12, 3.0, LATER_TIMESTAMP),
    (USER_ID_BASE + 7, MOVIE_ID_BASE + 12, 3.0, LATER_TIMESTAMP),
    (USER_ID_BASE + 8, MOVIE_ID_BASE + 1, None, None),
    (0, MOVIE_ID_BASE + 12, 1.0, LATER_TIMESTAMP),
]

MOVIE_TAGS = [
    (None, None, None, None),
    (USER_ID_BASE + 1, MOVIE_ID_BASE + 1, "", T),
    (USER_ID_BASE + 1, MOVIE_ID_BASE + 1, None, T),
    (USER_ID_BASE + 1, MOVIE_ID_BASE + 1, "  ", T),
    (USER_ID_BASE + 1, MOVIE_ID_BASE + 3, " Slow ", T),
    (USER_ID_BASE + 1, MOVIE_ID_BASE + 3, "slow", T),
    (USER_ID_BASE + 2, MOVIE_ID_BASE + 3, "SLOW", T),
    (USER_ID_BASE + 2, MOVIE_ID_BASE + 3, "two\nlines", T),
    (USER_ID_BASE + 2, MOVIE_ID_BASE + 3, "\tÉtude", T),
    (USER_ID_BASE + 2, MOVIE_ID_BASE + 3, "a|b", T),
    (0, MOVIE_ID_BASE + 3, "by nobody", T),
]

MOVIE_LINKS = [
    (MOVIE_ID_BASE + 1, None, None),
    (MOVIE_ID_BASE + 2, "", 1),
    (MOVIE_ID_BASE + 3, "0000007", 2),
    (MOVIE_ID_BASE + 99, "0000007", 2),
]

MOVIE_LOOKUPS = [
    (-1, None, None),
    (-2, MOVIE_ID_BASE + 1, ""),
    (-2, MOVIE_ID_BASE + 2, None),
    (-2, MOVIE_ID_BASE + 99, "Tight(2020)"),
    (-3, None, "TWIN PIERS  FERRY "),
    (-3, None, "tight"),
    (-3, None, "Tight (2021)"),
    (-3, None, "   "),
]

_CSV_FILES = {
    ("odd-movies.csv", "movies"): [
        "movieId,title,genres",
        f'{MOVIE_ID_BASE + 1},"",',
        f'{MOVIE_ID_BASE + 3}," a, ""b"" \\ (2001) ",X|Y',
        f'"{MOVIE_ID_BASE + 3}","""",""""""',
        f"{MOVIE_ID_BASE + 50},New (2025),Drama",
        ",No Id,Drama",
        '1,"open',
        '1,a"b,c',
        '1,"a"b,c',
        '1, "a",c',
        "+1,a,b",
        " 1,a,b",
        "1,a",
        "1,a,b,",
        "",
        "movieId,title,genres",
        f'{MOVIE_ID_BASE + 51},"' + 'x"",y' * 20_000 + '",Long',
    ],
    ("odd-ratings.csv", "ratings"): [
        "userId,movieId,rating,timestamp",
        ",,,",
        f"{MAX_LONG},-{MAX_LONG + 1},-0.5,0000000000000000000000007",
        f"{MAX_LONG + 1},1,1,1",
        "1,1,1.,1",
        "1,1,.5,1",
        "1,1,1e1,1",
        "1,1,NaN,1",
        "1.0,1,1,1",
        "１,1,1,1",
    ],
    ("odd-tags.csv", "tags"): [
        "userId,movieId,tag,timestamp",
        "1,2147483648,  ,",
        '1,2,"\\",',
    ],
    ("odd-links.csv", "links"): ["movieId,imdbId,tmdbId", "1,0000001,", '2,"007",n/a'],
    ("header-only.csv", "links"): ['"a,b",,c'],
    ("broken-header.csv", "links"): ['"a,b', "1,2,3"],
    ("empty-header.csv", "links"): ["", "1"],
}

CSV_LINES = [
    (RECORD_ID_BASE + 100 * file_no + line_no, name, kind, line_no, text)
    for file_no, ((name, kind), lines) in enumerate(_CSV_FILES.items())
    for line_no, text in enumerate(lines, 1)
]

COMMANDS = [
    "",
    ",",
    "all  ",
    "all\n",
    "all 1",
    " all",
    "cluster",
    "rec",
    "rec\t7",
    "rec ７",
    "rec 0",
    f"rec  000{USER_ID_BASE + 4} ",
    f"rec {MAX_LONG}",
    "comp 7 007",
    "comp 7,8",
    f"comp {USER_ID_BASE + 2}  {USER_ID_BASE + 3}",
    f"watch {USER_ID_BASE + 1}",
    f"watch {USER_ID_BASE + 2} , {USER_ID_BASE + 3},0{USER_ID_BASE + 2},0",
    "watch 0",
    "watch 1 2",
    "watch 1,  ",
    f"fav {USER_ID_BASE + 3},{USER_ID_BASE + 3},{USER_ID_BASE + 6}",
    "year 0000,1990, 1990",
    "year 199",
    "genre  Drama , drama,*,😀,(no genres listed)",
    'genre "War"',
    "genre War,,Drama",
    "genre  ",
    f'movie {MOVIE_ID_BASE + 4}, "twin piers ferry (1990)",0{MOVIE_ID_BASE + 4}, " ", "7", 0',
    'movie "a,b", "c"',
    'movie ""',
    'movie "a" "b"',
    "fav " + ",".join(map(str, range(1, 5001))),
]

EDGE_CASE_ROWS = {
    "movies": (schemas.MOVIES, MOVIES),
    "ratings": (schemas.RATINGS, RATINGS),
    "rating_updates": (schemas.RATINGS, RATING_UPDATES),
    "movie_tags": (schemas.MOVIE_TAGS, MOVIE_TAGS),
    "movie_links": (schemas.MOVIE_LINKS, MOVIE_LINKS),
    "csv_lines": (schemas.CSV_LINES, CSV_LINES),
    "typed_commands": (
        schemas.TYPED_COMMANDS,
        list(enumerate(COMMANDS, RECORD_ID_BASE)),
    ),
    "movie_lookups": (schemas.MOVIE_LOOKUPS, MOVIE_LOOKUPS),
    "catalog_searches": (
        schemas.CATALOG_SEARCHES,
        [
            (-1, None, None),
            (-2, "", 0),
            (-2, "War", 9999),
            (-2, "War", 0),
            (-3, "*", -1),
        ],
    ),
    "user_groups": (
        schemas.USER_GROUPS,
        [
            (0, None),
            (-1, USER_ID_BASE + 1),
            (-2, USER_ID_BASE + 2),
            (-2, USER_ID_BASE + 2),
            (-2, USER_ID_BASE + 3),
            (-2, 0),
            (-3, USER_ID_BASE + 4),
        ],
    ),
    "user_pairs": (
        schemas.USER_PAIRS,
        [
            (0, None, None),
            (-1, USER_ID_BASE + 2, USER_ID_BASE + 3),
            (-2, USER_ID_BASE + 3, USER_ID_BASE + 2),
            (-3, USER_ID_BASE + 2, USER_ID_BASE + 2),
            (-4, 0, -1),
        ],
    ),
    "rec_requests": (
        schemas.REC_REQUESTS,
        [
            (0, -1),
            (-1, USER_ID_BASE + 1),
            (-2, USER_ID_BASE + 4),
            (-3, USER_ID_BASE + 4),
        ],
    ),
}
