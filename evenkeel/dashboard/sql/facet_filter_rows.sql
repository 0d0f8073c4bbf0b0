SELECT * FROM survey_responses
WHERE gender IN ('female', 'non-binary')
  AND department IN ('Engineering', 'Nursing', chr(201) || 'tudes Romanes')
  AND year IN (1, 2)
