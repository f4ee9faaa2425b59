SELECT DISTINCT sel, san FROM points WHERE melo IS NULL OR trim(melo, ' ') = ''
