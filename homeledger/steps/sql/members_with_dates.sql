-- uses: members, advert_spans
SELECT * FROM members LEFT JOIN advert_spans USING (property_code)
