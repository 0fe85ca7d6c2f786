WITH texts AS (
    SELECT DISTINCT smiles_iso, string_split(smiles_iso, '.') AS segments FROM samples WHERE smiles_iso <> ''
), longest AS (
    SELECT smiles_iso,
           list_filter(segments, lambda s: length(s) = list_max(list_transform(segments, lambda t: length(t)))) AS top
    FROM texts
), standardised AS (
    SELECT smiles_iso, if(len(top) = 1, top[1], smiles_iso) AS parent FROM longest
), usable AS (
    SELECT *, md5('4' || smiles_iso) AS h5 FROM standardised
    WHERE length(replace(parent, '(', '')) = length(replace(parent, ')', ''))
), branches AS (
    SELECT smiles_iso, unnest(found) AS branch, generate_subscripts(found, 1) AS place
    FROM (SELECT smiles_iso, regexp_extract_all(parent, '\(([^()]+)\)', 1) AS found FROM usable)
), fragments AS (
    SELECT smiles_iso, translate(branch, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS fragment_h4,
           arg_max(branch, place) AS fragment_smiles
    FROM branches GROUP BY ALL
)
SELECT sample_id AS struc_id, md5('1' || parent) AS h1, md5('2' || parent) AS h2, md5('3' || parent) AS h3,
       md5('4' || parent) AS h4, h5, fragment_h4, fragment_smiles
FROM samples LEFT JOIN usable USING (smiles_iso) LEFT JOIN fragments USING (smiles_iso)
