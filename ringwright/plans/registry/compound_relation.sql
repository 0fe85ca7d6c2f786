SELECT public_id AS struc_id, molregno, molfile AS structure
FROM compound_structures JOIN public_ids ON entity_id = molregno
WHERE entity_type = 'COMPOUND'
