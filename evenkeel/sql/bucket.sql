CASE WHEN level <= cut_low THEN 'low'
     WHEN level <= cut_high THEN 'moderate'
     WHEN level > cut_high THEN 'high' END
