-- Each word's bucket: the low 18 bits of the 32-bit x86 MurmurHash3 of its UTF-8 bytes, with seed 42.
-- uses: title_counts
WITH RECURSIVE
bytes AS (
    SELECT term, unnest(range(strlen(term))) AS place FROM (SELECT DISTINCT term FROM title_counts)
),
blocks AS (
    SELECT term, place // 4 AS block_no, count(*) = 4 AS is_full,
           sum(('0x' || substr(hex(term), 2 * place + 1, 2))::BIGINT << (8 * (place % 4)))
               * 3432918353 % 4294967296 AS scaled,
           ((scaled << 15 | (scaled >> 17)) % 4294967296) * 461845907 % 4294967296 AS mixed
    FROM bytes GROUP BY term, block_no
),
absorbed(term, block_no, state) AS (
    SELECT DISTINCT term, 0::BIGINT, 42::HUGEINT FROM bytes
    UNION ALL
    SELECT term, block_no + 1, if(is_full, ((h << 13 | (h >> 19)) * 5 + 3864292196) % 4294967296, h)
    FROM (SELECT term, block_no, is_full, xor(state, mixed) AS h FROM absorbed JOIN blocks USING (term, block_no))
),
finished AS (
    SELECT term, xor(arg_max(state, block_no), strlen(term)::HUGEINT) AS a,
           xor(a, a >> 16) * 2246822507 % 4294967296 AS b,
           xor(b, b >> 13) * 3266489909 % 4294967296 AS c
    FROM absorbed GROUP BY term
)
SELECT term, (xor(c, c >> 16) % 262144)::INTEGER AS bucket_no FROM finished
