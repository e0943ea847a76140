-- Members projected onto their 32-bit integer columns.
SELECT review_count, useful, funny, cool, fans, compliment_hot, compliment_more, compliment_profile, compliment_cute, compliment_list, compliment_note, compliment_plain, compliment_cool, compliment_funny, compliment_writer, compliment_photos FROM reviewers
