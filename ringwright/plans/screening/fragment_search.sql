SELECT search_id, id, n_held - n_shared AS n_other FROM ${search_overlaps} WHERE n_shared = n_wanted
