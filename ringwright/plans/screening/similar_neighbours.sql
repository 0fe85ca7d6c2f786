SELECT unnest([set_a, set_b]) AS set_id, unnest([set_b, set_a]) AS neighbour, similarity FROM ${similar_fragment_sets}
