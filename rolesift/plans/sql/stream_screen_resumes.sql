-- uses: screen_resumes
SELECT * EXCLUDE (margin) FROM screen_resumes
