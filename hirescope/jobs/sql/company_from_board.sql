-- Display names of ashby and lever board tokens: hyphens to spaces, each space-separated word capitalised.
SELECT DISTINCT source, board_token,
       array_to_string(list_transform(string_split(lower(replace(board_token, '-', ' ')), ' '),
                                      lambda w: upper(w[1:1]) || w[2:]), ' ') AS company
FROM payloads
WHERE source IN ('ashby', 'lever')
