SELECT id, h1, h2, h3, h4, h5, fragment_h4, fragment_smiles, source, max(created) AS created, batch_file,
       count(*) AS n_copies
FROM (SELECT * FROM loaded_fragments
      QUALIFY batch_file = first(batch_file) OVER (PARTITION BY source, id ORDER BY created DESC, batch_file DESC))
GROUP BY ALL
