WITH records AS (
    SELECT DISTINCT feed_id, received_at, if(json_valid(payload), payload, '{}') AS doc FROM user_feed
), texts AS (
    SELECT feed_id, doc ->> 'username' AS username, doc ->> 'email' AS email, doc ->> 'phone' AS phone,
           if(json_exists(doc, 'registration_date'), doc ->> 'registration_date', received_at::DATE::VARCHAR) AS joined,
           doc ->> 'date_of_birth' AS born,
           if(json_exists(doc, 'preferred_payment_method'), doc ->> 'preferred_payment_method', 'card') AS payment,
           if(json_exists(doc, 'status'), doc ->> 'status', 'active') AS status
    FROM records
), valid AS (
    SELECT *, min(feed_id) OVER (PARTITION BY username) AS first_with_name,
           min(feed_id) OVER (PARTITION BY email) AS first_with_email
    FROM texts
    WHERE length(username) <= 50 AND length(email) <= 100 AND coalesce(length(phone), 0) <= 15
      AND coalesce(length(payment), 0) <= 20 AND coalesce(status, 'active') IN ('active', 'suspended', 'inactive')
      AND length(joined) = 10 AND TRY_CAST(joined AS DATE)::VARCHAR = joined
      AND (born IS NULL OR length(born) = 10 AND TRY_CAST(born AS DATE)::VARCHAR = born)
)
SELECT feed_id, (SELECT coalesce(max(user_id), 0) FROM users) + row_number() OVER (ORDER BY feed_id) AS user_id,
       username, email, phone, joined::DATE AS registration_date, born::DATE AS date_of_birth,
       payment AS preferred_payment_method, status
FROM valid
WHERE feed_id = first_with_name AND feed_id = first_with_email
  AND username NOT IN (SELECT username FROM users) AND email NOT IN (SELECT email FROM users)
