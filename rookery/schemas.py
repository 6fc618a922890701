"""Fixed schemas of the warehouse tables and text records (DDL strings)."""

GAMES = (
    "id string, event_name string, link string, game_date bigint, "
    "black_player_name string, black_player_elo int, black_player_title string, "
    "white_player_name string, white_player_elo int, white_player_title string, "
    "result tinyint, rating_outcome_for_white int, rating_outcome_for_black int, "
    "eco string, opening string, timecontrol_duration int, timecontrol_increment int, "
    "termination int, day string"
)

MOVES = (
    "game_id string, move_id int, from_file tinyint, from_rank tinyint, "
    "to_file tinyint, to_rank tinyint, capture boolean, promotion tinyint, "
    "is_check boolean, is_checkmate boolean"
)

EVALS = "game_id string, move_id int, eval float"

SERVING_GAMES = "id string, opening string, white_player_elo int"

SERVING_MOVES = (
    "id string, game_id string, from_file int, from_rank int, to_file int, to_rank int"
)

RAW_GAMES = "archive string, metadata string, moves string"

EMBEDDINGS = "id string, text string, embeddings array<float>"

COMMENTS = "id string, text string"

GAMES_COLUMNS = [c.strip().split(" ")[0] for c in GAMES.split(",")]
MOVES_COLUMNS = [c.strip().split(" ")[0] for c in MOVES.split(",")]
EVALS_COLUMNS = [c.strip().split(" ")[0] for c in EVALS.split(",")]

# Schema and file-row cap of each exported warehouse kind.
KINDS = {
    "games": (GAMES, 320_000),
    "moves": (MOVES, 1_920_000),
    "evals": (EVALS, 1_920_000),
}


def read_table(spark, tables_dir: str, name: str):
    """Read one Parquet table ``name`` from a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
