-- uses: term_vocabulary
SELECT * FROM review_terms SEMI JOIN term_vocabulary USING (term)
