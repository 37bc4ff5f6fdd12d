WITH words AS (
    SELECT
        text_id,
        token_no,
        CASE WHEN kind = 'valence' THEN weight END AS valence,
        lag({kind: kind, step: weight}, 1) OVER reading AS back1,
        lag({kind: kind, step: weight * 0.95}, 2) OVER reading AS back2,
        lag({kind: kind, step: weight * 0.9}, 3) OVER reading AS back3,
        min(token_no) FILTER (word = 'but') OVER (PARTITION BY text_id) AS contrast
    FROM text_tokens LEFT JOIN sentiment_lexicon USING (word)
    WHERE length(word) > 1
    WINDOW reading AS (PARTITION BY text_id ORDER BY token_no)
), modified AS (
    SELECT
        text_id,
        CASE back1.kind WHEN 'booster' THEN valence + if(valence < 0, -1, 1) * back1.step
            WHEN 'negation' THEN valence * -0.74 ELSE valence END AS after1,
        CASE back2.kind WHEN 'booster' THEN after1 + if(after1 < 0, -1, 1) * back2.step
            WHEN 'negation' THEN after1 * -0.74 ELSE after1 END AS after2,
        CASE back3.kind WHEN 'booster' THEN after2 + if(after2 < 0, -1, 1) * back3.step
            WHEN 'negation' THEN after2 * -0.74 ELSE after2 END AS after3,
        coalesce(after3, 0)
            * CASE WHEN token_no < contrast THEN 0.5 WHEN token_no > contrast THEN 1.5 ELSE 1 END
            AS score
    FROM words
), sums AS (
    SELECT
        text_id,
        sum(score) AS total,
        sum(if(score > 0, score + 1, 0)) AS p,
        sum(if(score < 0, 1 - score, 0)) AS m,
        count(*) FILTER (score = 0) AS z
    FROM modified
    GROUP BY text_id
), marks AS (
    SELECT
        text_id,
        count(*) FILTER (word = '?') AS asked,
        least(count(*) FILTER (word = '!'), 4) * 0.292
            + CASE WHEN asked > 3 THEN 0.96 WHEN asked > 1 THEN asked * 0.18 ELSE 0 END AS emphasis
    FROM text_tokens
    GROUP BY text_id
), stressed AS (
    SELECT
        text_id,
        if(abs(total) > 1e-9, total + sign(total) * emphasis, 0) AS s,
        p + if(p - m > 1e-9, emphasis, 0) AS pos,
        m + if(m - p > 1e-9, emphasis, 0) AS neg,
        z AS neu
    FROM cleaned_texts LEFT JOIN sums USING (text_id) LEFT JOIN marks USING (text_id)
)
SELECT
    text_id,
    coalesce(neg / (pos + neg + neu), 0) AS neg_share,
    coalesce(neu / (pos + neg + neu), 0) AS neu_share,
    coalesce(pos / (pos + neg + neu), 0) AS pos_share,
    round(s / sqrt(s * s + 15), 4) AS compound,
    CASE WHEN compound >= 0.05 THEN 'positive' WHEN compound <= -0.05 THEN 'negative'
        ELSE 'neutral' END AS sentiment
FROM stressed
