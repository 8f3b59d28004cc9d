SELECT user_id, format('user_{}', user_id) AS account_name, format('user{}@riders.example', user_id) AS mail_alias,
       format('555-{}00', lpad(user_id::VARCHAR, 4, '0')) AS phone_label
FROM users
