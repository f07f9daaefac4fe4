SELECT * EXCLUDE (all_tokens), shared_tokens / all_tokens AS similarity
FROM name_similarities
WHERE left_source < right_source AND 10 * shared_tokens >= 7 * all_tokens
