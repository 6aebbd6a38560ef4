-- 'white' tokens once, 'black' tokens twice.
SELECT seq, pos, word AS token FROM word_tokens, range(0, 2) t(r)
WHERE (word = 'white' AND r = 0) OR word = 'black'
