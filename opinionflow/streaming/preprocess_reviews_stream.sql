-- However the reviews arrive, the maintained table ends up equal to the batch result.
-- uses: preprocess_reviews
SELECT * FROM preprocess_reviews
