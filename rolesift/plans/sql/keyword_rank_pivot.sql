-- uses: build_title_keywords
SELECT title,
       nullif(count(*) FILTER (ranking = 1), 0) AS rank_1, max(term) FILTER (ranking = 1) AS term_1,
       nullif(count(*) FILTER (ranking = 2), 0) AS rank_2, max(term) FILTER (ranking = 2) AS term_2,
       nullif(count(*) FILTER (ranking = 3), 0) AS rank_3, max(term) FILTER (ranking = 3) AS term_3,
       nullif(count(*) FILTER (ranking = 4), 0) AS rank_4, max(term) FILTER (ranking = 4) AS term_4,
       nullif(count(*) FILTER (ranking = 5), 0) AS rank_5, max(term) FILTER (ranking = 5) AS term_5,
       nullif(count(*) FILTER (ranking = 6), 0) AS rank_6, max(term) FILTER (ranking = 6) AS term_6,
       nullif(count(*) FILTER (ranking = 7), 0) AS rank_7, max(term) FILTER (ranking = 7) AS term_7,
       nullif(count(*) FILTER (ranking = 8), 0) AS rank_8, max(term) FILTER (ranking = 8) AS term_8,
       nullif(count(*) FILTER (ranking = 9), 0) AS rank_9, max(term) FILTER (ranking = 9) AS term_9,
       nullif(count(*) FILTER (ranking = 10), 0) AS rank_10, max(term) FILTER (ranking = 10) AS term_10,
       nullif(count(*) FILTER (ranking = 11), 0) AS rank_11, max(term) FILTER (ranking = 11) AS term_11,
       nullif(count(*) FILTER (ranking = 12), 0) AS rank_12, max(term) FILTER (ranking = 12) AS term_12,
       nullif(count(*) FILTER (ranking = 13), 0) AS rank_13, max(term) FILTER (ranking = 13) AS term_13,
       nullif(count(*) FILTER (ranking = 14), 0) AS rank_14, max(term) FILTER (ranking = 14) AS term_14,
       nullif(count(*) FILTER (ranking = 15), 0) AS rank_15, max(term) FILTER (ranking = 15) AS term_15,
       nullif(count(*) FILTER (ranking = 16), 0) AS rank_16, max(term) FILTER (ranking = 16) AS term_16,
       nullif(count(*) FILTER (ranking = 17), 0) AS rank_17, max(term) FILTER (ranking = 17) AS term_17,
       nullif(count(*) FILTER (ranking = 18), 0) AS rank_18, max(term) FILTER (ranking = 18) AS term_18,
       nullif(count(*) FILTER (ranking = 19), 0) AS rank_19, max(term) FILTER (ranking = 19) AS term_19,
       nullif(count(*) FILTER (ranking = 20), 0) AS rank_20, max(term) FILTER (ranking = 20) AS term_20
FROM build_title_keywords GROUP BY title
