"""Schemas of the three music tables."""

AUDIO_FEATURES = (
    "danceability",
    "energy",
    "loudness",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
)

SONGS_SCHEMA = (
    "track_id string, artists string, track_name string, track_genre string, popularity bigint, "
    "duration_ms bigint, "
    + ", ".join(f"{feature} double" for feature in AUDIO_FEATURES)
)
PLAYS_SCHEMA = (
    "user_id bigint, track_id string, listen_time timestamp_ntz, listen_ms bigint"
)
LISTENERS_SCHEMA = "user_id bigint, user_name string, user_age int, user_country string, created_at string"
