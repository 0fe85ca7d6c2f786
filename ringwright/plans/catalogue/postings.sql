SELECT DISTINCT id, fragment_h4 FROM loaded_fragments WHERE fragment_h4 IS NOT NULL
