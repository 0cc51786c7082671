"""Declared schemas of the source tables that the jobs read."""

SCHEMAS = {
    "census": (
        "person_id bigint, district_id bigint, earns int, hours int, bachelor int, married int,"
        " surveyed_at timestamp_ntz, loaded_on date"
    ),
    "houses": "id bigint, tax int, bedroom int, bath double, price int, size int, lot int",
    "patients": "id bigint not null, second_attack int, treatment int, trait_anxiety int",
    "xy_pairs": "x int, y int",
    "array_pairs": "id bigint, array1 array<int>, array2 array<int>",
    "point_samples": "pid bigint, points array<double>",
    "feature_rows": "id bigint, y double, outcome int, x array<double>",
    "embeddings": "vec_id bigint not null, embedding array<float>, label int",
    "value_rows": "line_id bigint not null, table_name string not null, row_text string",
    "texts": "id bigint not null, words string",
    "text_inserts": "insert_no bigint not null, id bigint, words string",
    "tagged_words": (
        "sentence_id bigint not null, word_no int not null, word string not null, pos string"
    ),
    "pos_lexicon": "word string, pos string, freq int",
}

# Expected dimensions of the vector columns. Rows with a different dimension are skipped.
POINT_WIDTH = 13
FEATURE_WIDTH = 24
EMBEDDING_WIDTH = 64
