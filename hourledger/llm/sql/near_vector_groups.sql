WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS embedding
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x != 0]) > 0
), links AS (
    SELECT own.vec_id, other.vec_id AS partner
    FROM usable own JOIN usable other USING (label)
    WHERE CASE WHEN own.vec_id != other.vec_id AND len(own.embedding) = len(other.embedding)
               THEN list_cosine_similarity(own.embedding, other.embedding) >= 0.93 END
), reached AS (
    SELECT vec_id, vec_id AS partner FROM embeddings
    UNION
    SELECT reached.vec_id, links.partner FROM reached JOIN links ON links.vec_id = reached.partner
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(partner) AS component_id, vec_id = min(partner) AS kept
FROM reached
GROUP BY vec_id
